SELECT category, experience, contract, currency, count(*) AS entries, min(midpoint) AS lowest,
       quantile_cont(midpoint, 0.25) AS p25, quantile_cont(midpoint, 0.5) AS p50,
       quantile_cont(midpoint, 0.75) AS p75, max(midpoint) AS highest
FROM offer_pay GROUP BY ALL
