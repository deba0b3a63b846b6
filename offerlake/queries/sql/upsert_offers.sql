SELECT * REPLACE (if(location IS NULL, kept_id, min(kept_id) OVER offer) AS kept_id)
FROM merge_input
WINDOW offer AS (PARTITION BY title, company, location, category)
QUALIFY location IS NULL OR row_number() OVER (offer ORDER BY date_add DESC NULLS LAST, origin DESC, origin_id) = 1
