SELECT DISTINCT location FROM stored_offers WHERE location IS NOT NULL ORDER BY 1
