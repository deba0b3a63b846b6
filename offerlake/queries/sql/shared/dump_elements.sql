-- Each element of each dump, with the reason for rejecting it.
SELECT *,
       CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN (element ->> 'title') IS NULL THEN 'no_title'
            WHEN (element ->> 'company_name') IS NULL THEN 'no_company'
            WHEN len([s FOR s IN skills IF (s ->> 'name') IS NULL]) > 0 THEN 'no_skill_name'
       END AS reason
FROM (
    SELECT *, element -> 'skills' AS raw_skills, element -> 'employment_types' AS raw_contracts,
           as_list(raw_skills) AS skills, as_list(raw_contracts) AS contracts
    FROM (
        SELECT file_path, CAST(generate_subscripts(elements, 1) - 1 AS INT) AS record_no, unnest(elements) AS element
        FROM dump_arrays
    )
)
