SELECT snapshot_month, experience, operating_mode, count(*) AS total_offers,
       count(*) FILTER (month_of(date_add) = snapshot_month) AS fresh_offers
FROM (
    SELECT month_of(first_day) AS snapshot_month, experience, operating_mode, date_add
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(seen_at)), max(seen_at), INTERVAL 1 MONTH)) AS first_day
        FROM sightings
    )
    JOIN sightings ON seen_at < first_day + INTERVAL 1 MONTH
    QUALIFY location IS NULL OR row_number() OVER (
        PARTITION BY first_day, title, company, location, category ORDER BY date_add DESC NULLS LAST, arrival_id) = 1
)
GROUP BY 1, 2, 3
