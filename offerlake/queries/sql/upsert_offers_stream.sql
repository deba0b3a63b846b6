SELECT * EXCLUDE (batch_id, seen_at) FROM sightings
QUALIFY location IS NULL OR row_number() OVER (
    PARTITION BY title, company, location, category ORDER BY date_add DESC NULLS LAST, arrival_id) = 1
