WITH cells AS (
    SELECT category, date_trunc('month', date_add) AS first_day, mode AS operating_mode,
           count(*) FILTER (o.operating_mode = mode) AS total_offers, total_offers / count(*) AS share
    FROM offers o, (SELECT DISTINCT operating_mode AS mode FROM offers WHERE date_add IS NOT NULL)
    WHERE date_add IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT c.category, month_of(c.first_day) AS year_month, c.operating_mode, c.total_offers, c.share,
       p.share AS previous_share
FROM cells c
LEFT JOIN cells p
  ON p.category = c.category AND p.operating_mode = c.operating_mode AND p.first_day = c.first_day - INTERVAL 1 MONTH
