SELECT month_of(m.first_day) AS year_month, experience, contract, currency,
       count(*) FILTER (age = 0) AS entries, avg(midpoint) FILTER (age = 0) AS avg_salary,
       entries / any_value(all_offers) AS disclosed_share,
       avg(midpoint) FILTER (age BETWEEN 0 AND 2) AS avg_salary_3m,
       avg(midpoint) FILTER (age = 12) AS avg_salary_year_ago
FROM (SELECT date_trunc('month', date_add) AS first_day, experience, count(*) AS all_offers FROM offers GROUP BY ALL) m
JOIN offer_pay USING (experience), LATERAL (SELECT date_diff('month', date_add, first_day) AS age)
GROUP BY 1, 2, 3, 4
HAVING entries > 0
