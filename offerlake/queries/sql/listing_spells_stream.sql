SELECT title, company, location, category, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS sightings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY title, company, location, category ORDER BY seen_at) AS spell
    FROM (
        SELECT *, seen_at - INTERVAL 720 HOUR > lag(seen_at) OVER (
            PARTITION BY title, company, location, category ORDER BY seen_at) AS after_gap
        FROM sightings WHERE location IS NOT NULL
    )
)
GROUP BY title, company, location, category, spell
