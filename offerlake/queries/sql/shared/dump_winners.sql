-- The newest version of each offer among the files without a bad record.
SELECT * FROM normalize_offers
WHERE file_path NOT IN (SELECT file_path FROM reject_bad_records)
QUALIFY row_number() OVER (
    PARTITION BY title, company, location, category ORDER BY date_add DESC NULLS LAST, file_path, record_no) = 1
