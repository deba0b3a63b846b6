WITH spells AS (
    SELECT category, CAST(date_sub('day', first_seen, last_seen) AS INT) AS days,
           last_seen + INTERVAL 720 HOUR < max(last_seen) OVER () AS is_over
    FROM listing_spells_stream
), endings AS (
    SELECT category, days,
           (SELECT count(*) FROM spells longer WHERE longer.category = s.category AND longer.days >= s.days) AS at_risk,
           count(*) AS ended
    FROM spells s WHERE is_over GROUP BY 1, 2
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS still_listed FROM endings
