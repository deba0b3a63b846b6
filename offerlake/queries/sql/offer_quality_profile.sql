SELECT source, column_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
       count(*) FILTER (text = '') AS empty_rows, count(*) FILTER (text <> trimmed(text)) AS padded_rows,
       count(*) FILTER (text <> '' AND (
           (column_name = 'date_add' AND as_time(text) IS NULL)
           OR (column_name IN ('salary', 'tech_stack') AND as_object(text) IS NULL))) AS unreadable_rows,
       count(DISTINCT text) AS distinct_values
FROM offer_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    title, company, location, category, position, date_add, salary, experience, employment, operating_mode,
    tech_stack, link))
GROUP BY 1, 2
