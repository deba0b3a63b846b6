SELECT source, employment, count(*) AS total_offers, count(DISTINCT company) AS companies,
       count(*) FILTER (offer_id IN (SELECT offer_id FROM offer_skills WHERE technology = 'SQL')) AS with_sql,
       min(date_add) AS first_published, max(date_add) AS last_published
FROM offers GROUP BY 1, 2
