SELECT line_no, regexp_extract(line_text, 'https?://[^\t-\r\x{85}\p{Z}]+') AS url FROM link_notes WHERE url <> ''
