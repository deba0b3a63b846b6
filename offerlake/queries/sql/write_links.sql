SELECT row_number() OVER (ORDER BY line_no) AS line_no, url FROM read_links
