SELECT DISTINCT experience FROM stored_offers WHERE experience IS NOT NULL ORDER BY 1
