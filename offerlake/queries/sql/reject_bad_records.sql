SELECT file_path, record_no, reason FROM dump_elements WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, NULL, 'bad_file' FROM dump_arrays WHERE elements IS NULL
