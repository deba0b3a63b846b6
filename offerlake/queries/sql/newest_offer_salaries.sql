SELECT experience, currency,
       round(avg(midpoint) FILTER (contract = 'b2b')) AS avg_b2b_salary,
       round(avg(midpoint) FILTER (contract = 'permanent')) AS avg_permanent_salary
FROM upsert_offers_stream JOIN feed_pay USING (arrival_id)
WHERE contract IN ('b2b', 'permanent')
GROUP BY 1, 2
