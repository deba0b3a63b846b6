SELECT month_of(date_add) AS year_month, count(*) AS total_offers FROM offers GROUP BY 1 ORDER BY 1 NULLS FIRST
