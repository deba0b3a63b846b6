SELECT category, market_day, count(*) AS open_offers,
       count(*) FILTER (day_before IS DISTINCT FROM market_day - 1) AS newly_open
FROM (
    SELECT category, CAST(seen_at AS DATE) + CAST(later AS INT) AS market_day,
           lag(market_day) OVER (PARTITION BY title, company, location, category ORDER BY market_day) AS day_before
    FROM sightings, range(30) days (later)
    WHERE location IS NOT NULL
    GROUP BY title, company, location, category, market_day
)
WHERE market_day <= (SELECT max(seen_at) FROM sightings WHERE location IS NOT NULL)
GROUP BY 1, 2
