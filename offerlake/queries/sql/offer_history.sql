SELECT title, company, location, category, CAST(row_number() OVER offer AS INT) AS version_no, arrival_id,
       date_add AS valid_from, lead(date_add) OVER offer AS valid_to,
       salary, experience, operating_mode, tech_stack, link
FROM (
    SELECT * FROM sightings WHERE date_add IS NOT NULL AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, company, location, category, date_add ORDER BY arrival_id) = 1
)
WINDOW offer AS (PARTITION BY title, company, location, category ORDER BY date_add)
