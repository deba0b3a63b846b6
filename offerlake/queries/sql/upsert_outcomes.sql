SELECT batch_id, count(*) AS received,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'ignored') AS ignored, count(*) FILTER (outcome IS NULL) AS rejected
FROM offer_feed
LEFT JOIN (
    SELECT origin, origin_id,
           CASE WHEN location IS NULL OR count(*) OVER earlier = 0 THEN 'inserted'
                WHEN date_add > coalesce(max(date_add) OVER earlier, TIMESTAMP '-infinity') THEN 'updated'
                ELSE 'ignored' END AS outcome
    FROM merge_input
    WINDOW earlier AS (
        PARTITION BY title, company, location, category ORDER BY origin DESC, origin_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) ON origin = 'feed' AND origin_id = arrival_id
GROUP BY batch_id
