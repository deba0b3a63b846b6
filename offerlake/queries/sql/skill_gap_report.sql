WITH profile (technology, own_level) AS (
    VALUES ('Python', 4), ('SQL', 4), ('English', 4), ('Git', 3), ('Docker', 3), ('PostgreSQL', 3), ('Linux', 2)
), judged AS (
    SELECT offer_id, technology, coalesce(skill_level, 0) AS needed, coalesce(own_level < needed, true) AS is_gap
    FROM offer_skills LEFT JOIN profile USING (technology)
), near AS (
    SELECT offer_id, max(technology) FILTER (is_gap) AS technology, max(needed) FILTER (is_gap) AS skill_level
    FROM judged GROUP BY offer_id HAVING count_if(is_gap) <= 1
), goals AS (
    SELECT technology, skill_level FROM near UNION SELECT NULL, NULL
)
SELECT g.technology, g.skill_level, count(n.offer_id) AS total_offers, avg(midpoint) AS avg_b2b_salary
FROM goals g
LEFT JOIN near n
  ON n.technology IS NOT DISTINCT FROM g.technology AND coalesce(n.skill_level, 0) <= coalesce(g.skill_level, 0)
LEFT JOIN offer_pay p ON p.offer_id = n.offer_id AND contract = 'b2b' AND currency = 'PLN'
GROUP BY 1, 2
