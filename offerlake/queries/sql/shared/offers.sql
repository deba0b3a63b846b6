-- The stored offers with their publication time.
SELECT * REPLACE (as_time(date_add) AS date_add) FROM stored_offers
