SELECT experience, currency,
       round(avg(midpoint) FILTER (contract = 'b2b')) AS avg_b2b_salary,
       round(avg(midpoint) FILTER (contract = 'permanent')) AS avg_permanent_salary
FROM offer_pay GROUP BY 1, 2
