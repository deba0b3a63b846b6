SELECT location, count(*) AS vacancies, count(*) FILTER (reach > 1) AS shared_vacancies,
       sum(1 / reach) AS weighted_vacancies
FROM (
    SELECT location, count(*) OVER (PARTITION BY title, company, category) AS reach
    FROM stored_offers WHERE location <> '' GROUP BY title, company, category, location
)
GROUP BY 1
