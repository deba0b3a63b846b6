SELECT technology, experience, contract, currency, count(*) AS entries, avg(midpoint) AS avg_salary, market_salary,
       avg(midpoint) / nullif(market_salary, 0) AS pay_ratio
FROM (SELECT *, avg(midpoint) OVER (PARTITION BY experience, contract, currency) AS market_salary FROM offer_pay)
JOIN offer_skills USING (offer_id)
GROUP BY technology, experience, contract, currency, market_salary
HAVING count(*) >= 5
