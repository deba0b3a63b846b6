SELECT CAST(date_trunc('week', date_add) AS DATE) AS week_start, category,
       count(DISTINCT (title, company, location, date_add)) AS publications, count(*) AS sightings
FROM sightings WHERE date_add IS NOT NULL GROUP BY 1, 2
