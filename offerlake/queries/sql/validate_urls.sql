SELECT *, regexp_full_match(url, 'https?://[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}(/.*)?') AS is_valid FROM read_links
