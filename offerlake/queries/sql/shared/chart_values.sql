-- The six charts of each selection.
WITH levels AS (
    SELECT selection, technology, skill_level, count(*) AS amount,
           sum(count(*)) OVER (PARTITION BY selection, technology) AS total
    FROM (SELECT selection, unnest(tech_stack, recursive := true) FROM charted_offers)
    GROUP BY 1, 2, 3
), priced AS (
    SELECT selection, experience, contract, upper(currency) AS currency, midpoint_of(e) AS midpoint
    FROM (SELECT selection, experience, unnest(salary, recursive := true) FROM charted_offers) e
    WHERE contract IN ('b2b', 'permanent') AND pay_from IS NOT NULL AND pay_to IS NOT NULL AND currency IS NOT NULL
)
SELECT selection, 'salary' AS report, experience AS label, currency AS detail, shown AS contract,
       round(avg(midpoint) FILTER (priced.contract = lower(shown))) AS amount
FROM priced, (VALUES ('B2B'), ('Permanent')) names (shown)
GROUP BY selection, experience, currency, shown
UNION ALL
SELECT selection, 'technology', technology, CAST(skill_level AS VARCHAR), NULL, amount FROM levels
QUALIFY dense_rank() OVER (PARTITION BY selection ORDER BY total DESC, technology) <= 15
UNION ALL
SELECT selection, 'location', location, NULL, NULL, count(*) FROM charted_offers GROUP BY selection, location
QUALIFY row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, location NULLS FIRST) <= 25
UNION ALL
SELECT selection, 'experience', experience, NULL, NULL, count(*) FROM charted_offers GROUP BY 1, 3
UNION ALL
SELECT selection, 'operating_mode', operating_mode, NULL, NULL, count(*) FROM charted_offers GROUP BY 1, 3
UNION ALL
SELECT selection, 'year_month', month_of(date_add), NULL, NULL, count(*) FROM charted_offers GROUP BY 1, 3
