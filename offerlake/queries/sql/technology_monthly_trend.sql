WITH counts AS (
    SELECT technology, first_day, count(*) AS total_offers, count(*) / any_value(in_month) AS share
    FROM (
        SELECT offer_id, date_trunc('month', date_add) AS first_day, count(*) OVER (PARTITION BY first_day) AS in_month
        FROM offers WHERE date_add IS NOT NULL
    )
    JOIN offer_skills USING (offer_id)
    GROUP BY 1, 2
)
SELECT c.technology, month_of(c.first_day) AS year_month, c.total_offers, c.share,
       CAST(rank() OVER (PARTITION BY c.first_day ORDER BY c.total_offers DESC) AS INT) AS place,
       coalesce(p.total_offers, 0) AS previous_offers
FROM counts c LEFT JOIN counts p ON p.technology = c.technology AND p.first_day = c.first_day - INTERVAL 1 MONTH
