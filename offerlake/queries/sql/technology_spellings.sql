WITH spelled AS (
    SELECT *, regexp_replace(lower(technology), '[\t-\r\x{85}\p{Z}._-]', '', 'g') AS family FROM offer_skills
)
SELECT technology, total_offers,
       first(technology) OVER (PARTITION BY family ORDER BY total_offers DESC, technology) AS canonical, family_offers
FROM (SELECT family, technology, count(*) AS total_offers FROM spelled GROUP BY ALL)
JOIN (SELECT family, count(DISTINCT offer_id) AS family_offers FROM spelled GROUP BY ALL) USING (family)
