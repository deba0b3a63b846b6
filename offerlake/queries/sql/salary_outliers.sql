SELECT offer_id, contract, currency, midpoint, peer_median,
       CASE WHEN pay_from <= 0 OR pay_to <= 0 THEN 'not_positive' WHEN pay_from > pay_to THEN 'swapped'
            WHEN midpoint < peer_median / 4 THEN 'too_low' WHEN midpoint > peer_median * 4 THEN 'too_high'
       END AS reason
FROM (SELECT *, median(midpoint) OVER (PARTITION BY experience, contract, currency) AS peer_median FROM offer_pay)
WHERE reason IS NOT NULL
