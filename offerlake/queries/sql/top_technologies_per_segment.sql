SELECT category, experience,
       CAST(row_number() OVER (PARTITION BY category, experience ORDER BY count(*) DESC, technology) AS INT) AS place,
       technology, count(*) AS total_offers, count(*) / any_value(in_segment) AS share,
       avg(skill_level) FILTER (skill_level BETWEEN 1 AND 5) AS avg_level
FROM (SELECT *, count(*) OVER (PARTITION BY category, experience) AS in_segment FROM stored_offers)
JOIN offer_skills USING (offer_id)
GROUP BY category, experience, technology
QUALIFY place <= 10
