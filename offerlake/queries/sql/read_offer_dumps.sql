SELECT file_path, record_no, element ->> 'id' AS id, element ->> 'title' AS title,
       element ->> 'company_name' AS company_name, element ->> 'city' AS city,
       element ->> 'marker_icon' AS marker_icon, element ->> 'published_at' AS published_at,
       element ->> 'experience_level' AS experience_level, element ->> 'workplace_type' AS workplace_type,
       CAST(len(contracts) AS INT) AS contract_count, CAST(len(skills) AS INT) AS skill_count
FROM dump_elements
WHERE reason IS DISTINCT FROM 'not_object'
