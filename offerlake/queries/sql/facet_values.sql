SELECT facet, facet_value, CAST(row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS INT) AS sort_order
FROM stored_offers UNPIVOT (facet_value FOR facet IN (category, location, position, experience, operating_mode))
GROUP BY facet, facet_value
