SELECT file_name, as_time(published_at) AS date_add
FROM (SELECT *, regexp_extract(html, '\\"publishedAt\\":\\"(.*?)\\"', 1) AS published_at FROM saved_pages)
WHERE html IS NOT NULL
