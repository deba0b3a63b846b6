SELECT *, (SELECT first(site ORDER BY site_rank, site) FROM site_selectors WHERE is_valid AND contains(url, site)) AS site
FROM validate_urls
