SELECT experience, count(*) AS total_offers FROM stored_offers GROUP BY 1 ORDER BY 2 DESC, 1
