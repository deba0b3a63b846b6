SELECT s.key AS technology, TRY_CAST(trunc(as_number(s.value)) AS INT) AS skill_level, count(*) AS total_offers,
       CAST(sum(count(*)) OVER (PARTITION BY s.key) AS BIGINT) AS total_for_tech
FROM upsert_offers_stream, json_each(as_object(tech_stack)) s
GROUP BY 1, 2
