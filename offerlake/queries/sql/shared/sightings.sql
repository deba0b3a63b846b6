-- The accepted rows of the feed with their publication time.
SELECT * REPLACE (as_time(date_add) AS date_add)
FROM offer_feed
WHERE title IS NOT NULL AND company IS NOT NULL AND category IS NOT NULL AND experience IS NOT NULL
  AND employment IS NOT NULL AND operating_mode IS NOT NULL AND source IS NOT NULL
