SELECT folder, m.key AS member_name,
       CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files, count(*) / any_value(in_folder) AS share
FROM (
    SELECT file_path, element, regexp_extract(file_path, '^([^/]*)/', 1) AS folder,
           count(*) OVER (PARTITION BY folder) AS in_folder
    FROM dump_elements WHERE reason IS DISTINCT FROM 'not_object'
), json_each(element) m
GROUP BY 1, 2, 3
