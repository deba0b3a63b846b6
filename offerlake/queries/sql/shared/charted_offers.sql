-- The typed offers of each selection that is charted: the market report's, each saved filter's, the dumps', the feed's.
SELECT 'market' AS selection, location, experience, operating_mode, date_add, salary, tech_stack
FROM read_offers
WHERE CAST(date_add AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
  AND experience IN ('junior', 'mid', 'senior') AND operating_mode IN ('remote', 'hybrid')
UNION ALL
SELECT CAST(filter_id AS VARCHAR), location, experience, operating_mode, date_add, salary, tech_stack
FROM read_offers JOIN report_filters
  ON (coalesce(date_from, '') = '' OR (length(date_from) = 10 AND CAST(date_add AS DATE) >= as_time(date_from)))
 AND (coalesce(date_to, '') = '' OR (length(date_to) = 10 AND CAST(date_add AS DATE) <= as_time(date_to)))
 AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
 AND (coalesce(len(locations), 0) = 0 OR list_contains(locations, location))
 AND (coalesce(len(positions), 0) = 0 OR list_contains(positions, position))
 AND (coalesce(len(experiences), 0) = 0 OR list_contains(experiences, experience))
 AND (coalesce(len(operating_modes), 0) = 0 OR list_contains(operating_modes, operating_mode))
UNION ALL
SELECT 'dumps', location, experience, operating_mode, date_add, salary, tech_stack FROM dump_winners
UNION ALL
SELECT 'feed', location, experience, operating_mode, date_add,
       (SELECT list({'contract': key, 'pay_from': as_number(low), 'pay_to': as_number(high), 'currency': currency})
        FROM (SELECT key, value -> 'from' AS low, value -> 'to' AS high, value ->> 'currency' AS currency
              FROM json_each(as_object(o.salary)))),
       (SELECT list({'technology': key, 'skill_level': TRY_CAST(trunc(as_number(value)) AS INT)})
        FROM json_each(as_object(o.tech_stack)))
FROM upsert_offers o
