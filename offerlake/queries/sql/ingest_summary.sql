SELECT file_path,
       CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored' WHEN elements IS NULL THEN 'bad_file'
            WHEN len(elements) = 0 THEN 'empty' WHEN bad > 0 THEN 'bad_records' ELSE 'loaded' END AS status,
       coalesce(len(elements), 0) AS total_records, coalesce(bad, 0) AS bad_records,
       coalesce(won, 0) AS current_offers
FROM dump_files
LEFT JOIN dump_arrays USING (file_path)
LEFT JOIN (SELECT file_path, count(reason) AS bad FROM dump_elements GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS won FROM dump_winners GROUP BY ALL) USING (file_path)
