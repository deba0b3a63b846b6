SELECT *, date_add IS NOT NULL
          AND list_count([title, company, category, location, source, link, operating_mode]) = 7 AS is_complete
FROM (SELECT * EXCLUDE (batch_id, seen_at) REPLACE (as_time(date_add) AS date_add) FROM offer_feed)
QUALIFY rank() OVER (
    PARTITION BY title, company, category, location, source, link, operating_mode
    ORDER BY date_add DESC NULLS LAST) = 1
