SELECT file_path, record_no, technology, TRY_CAST(trunc(as_number(raw_level)) AS INT) AS skill_level
FROM (
    SELECT *, item ->> 'name' AS technology, item -> 'level' AS raw_level
    FROM (
        SELECT file_path, record_no, unnest(skills) AS item, generate_subscripts(skills, 1) AS place
        FROM dump_elements WHERE reason IS NULL
    )
)
QUALIFY row_number() OVER (PARTITION BY file_path, record_no, technology ORDER BY place DESC) = 1
