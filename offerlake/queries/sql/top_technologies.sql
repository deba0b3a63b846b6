SELECT CAST(dense_rank() OVER (ORDER BY total_for_tech DESC, technology) AS INT) AS place, *
FROM technology_levels QUALIFY place <= 15
