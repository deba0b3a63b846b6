SELECT url, site, first_line_no, times_listed, coalesce(tries, 0) AS attempts, last_attempt_at, last_status
FROM (
    SELECT url, site, min(line_no) AS first_line_no, count(*) AS times_listed
    FROM route_urls WHERE site IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT url, count(DISTINCT fetch_id) AS tries, max(fetched_at) AS last_attempt_at,
           last(http_status ORDER BY fetched_at, fetch_id) AS last_status
    FROM page_fetches GROUP BY ALL
) USING (url)
WHERE url NOT IN (SELECT url FROM page_fetches WHERE http_status < 400 AND html IS NOT NULL)
