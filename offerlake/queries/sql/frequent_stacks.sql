WITH RECURSIVE subsets AS (
    SELECT offer_id, [technology] AS members FROM offer_skills
    UNION ALL
    SELECT offer_id, list_append(members, technology)
    FROM subsets JOIN offer_skills USING (offer_id)
    WHERE technology > members[-1] AND len(members) < 4
)
SELECT members[1] AS technology_1, members[2] AS technology_2, members[3] AS technology_3,
       members[4] AS technology_4, CAST(len(members) AS INT) AS stack_size, count(*) AS total_offers,
       count(*) / (SELECT count(DISTINCT offer_id) FROM offer_skills) AS support
FROM subsets WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= 5 AND count(*) * 500 >= (SELECT count(DISTINCT offer_id) FROM offer_skills)
