SELECT file_path, record_no,
       coalesce(lower(array_to_string([coalesce(c ->> 'type', '') FOR c IN contracts], ', ')), '') AS employment
FROM dump_elements WHERE reason IS NULL
