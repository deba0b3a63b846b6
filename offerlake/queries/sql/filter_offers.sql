SELECT * FROM filter_date_range INTERSECT SELECT * FROM filter_facets
