WITH periods AS (
    SELECT offer_id, month_of(date_add) BETWEEN '2021-10' AND '2022-09' AS is_before,
           month_of(date_add) BETWEEN '2022-10' AND '2023-09' AS is_after
    FROM offers
), moves AS (
    SELECT technology, count(*) FILTER (is_before) AS offers_before, count(*) FILTER (is_after) AS offers_after,
           (SELECT greatest(count(*), 1) FROM periods WHERE is_before) AS all_before,
           (SELECT greatest(count(*), 1) FROM periods WHERE is_after) AS all_after
    FROM periods JOIN offer_skills USING (offer_id) GROUP BY 1
)
SELECT if(change > 0, 'up', 'down') AS direction,
       CAST(row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, technology) AS INT) AS place,
       technology, offers_before, offers_after,
       offers_before / all_before AS share_before, offers_after / all_after AS share_after
FROM (SELECT *, offers_after * all_before - offers_before * all_after AS change FROM moves)
WHERE change <> 0
QUALIFY place <= 15
