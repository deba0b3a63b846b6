WITH listed AS (SELECT *, count(*) OVER (PARTITION BY technology) AS demand FROM offer_skills)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS both_offers,
       a.demand AS offers_a, b.demand AS offers_b,
       count(*) * (SELECT count(DISTINCT offer_id) FROM offer_skills) / (a.demand * b.demand) AS lift
FROM listed a JOIN listed b ON a.offer_id = b.offer_id AND a.technology < b.technology
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 5
