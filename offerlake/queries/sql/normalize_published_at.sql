SELECT file_path, record_no, as_time(published_at) AS date_add
FROM (SELECT *, element ->> 'published_at' AS published_at FROM dump_elements WHERE reason IS NULL)
