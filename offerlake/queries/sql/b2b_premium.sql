SELECT category, experience, currency, count(*) AS total_offers, avg(b.midpoint / p.midpoint) AS avg_ratio,
       count(*) FILTER (b.midpoint > p.midpoint) AS b2b_higher
FROM offer_pay b JOIN offer_pay p USING (offer_id, category, experience, currency)
WHERE b.contract = 'b2b' AND p.contract = 'permanent' AND b.midpoint > 0 AND p.midpoint > 0
GROUP BY ALL
