SELECT * EXCLUDE (file_path, record_no), file_path, record_no FROM normalize_offers
QUALIFY row_number() OVER (
    PARTITION BY title, company, location, category ORDER BY date_add DESC NULLS LAST, file_path, record_no) = 1
