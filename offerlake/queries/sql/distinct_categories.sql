SELECT DISTINCT category FROM stored_offers WHERE category IS NOT NULL ORDER BY 1
