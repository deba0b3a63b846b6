SELECT concat_ws(',', if(grouping(category) = 0, 'category', NULL), if(grouping(location) = 0, 'location', NULL),
                 if(grouping(experience) = 0, 'experience', NULL),
                 if(grouping(year_month) = 0, 'year_month', NULL)) AS grouped_by,
       category, location, experience, year_month, count(*) AS total_offers, count(DISTINCT company) AS companies
FROM (SELECT *, month_of(date_add) AS year_month FROM offers)
GROUP BY CUBE (category, location, experience, year_month)
HAVING count(*) > 0
