SELECT *, month_of(date_add) AS year_month FROM read_offers
