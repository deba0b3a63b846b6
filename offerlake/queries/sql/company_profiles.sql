SELECT company, count(*) AS total_offers, count(DISTINCT nullif(location, '')) AS locations,
       min(date_add) AS first_published, max(date_add) AS last_published,
       count(*) FILTER (operating_mode = 'remote') / count(*) AS remote_share,
       count(*) FILTER (offer_id IN (
           SELECT offer_id FROM offer_entries
           WHERE pay_from IS NOT NULL AND pay_to IS NOT NULL AND currency IS NOT NULL)) / count(*) AS disclosed_share,
       any_value(technology) AS top_technology
FROM offers
LEFT JOIN (
    SELECT company, technology FROM offers JOIN offer_skills USING (offer_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, technology) = 1
) USING (company)
GROUP BY company
