SELECT technology, skill_level, count(*) AS total_offers,
       CAST(sum(count(*)) OVER (PARTITION BY technology) AS BIGINT) AS total_for_tech
FROM offer_skills GROUP BY 1, 2 ORDER BY 4 DESC, 3 DESC, 1, 2 NULLS FIRST
