SELECT * FROM extract_links
