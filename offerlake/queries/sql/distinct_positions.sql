SELECT DISTINCT position FROM stored_offers WHERE position IS NOT NULL ORDER BY 1
