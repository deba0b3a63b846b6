SELECT line_no, trimmed(line_text) AS url FROM link_list WHERE url <> ''
