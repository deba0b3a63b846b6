SELECT CAST(row_number() OVER (ORDER BY total_offers DESC, location NULLS FIRST) AS INT) AS place, *
FROM offers_by_location QUALIFY place <= 25
