WITH RECURSIVE marks AS (
    SELECT arrival_id, [title, company, location, category] AS mark FROM sightings WHERE location IS NOT NULL
    UNION ALL
    SELECT arrival_id, [link] FROM sightings WHERE link <> ''
), spokes AS (
    SELECT arrival_id, min(arrival_id) OVER (PARTITION BY mark) AS hub FROM marks
), steps AS (
    SELECT DISTINCT a.hub, b.hub AS next_hub FROM spokes a JOIN spokes b USING (arrival_id)
), reached AS (
    SELECT hub, next_hub FROM steps
    UNION
    SELECT r.hub, s.next_hub FROM reached r JOIN steps s ON s.hub = r.next_hub
), members AS (
    SELECT arrival_id, title, coalesce(min(next_hub), arrival_id) AS cluster_id
    FROM sightings LEFT JOIN spokes USING (arrival_id) LEFT JOIN reached USING (hub)
    GROUP BY 1, 2
)
SELECT arrival_id, cluster_id, count(*) OVER whole AS cluster_rows, count(DISTINCT title) OVER whole AS cluster_titles
FROM members WINDOW whole AS (PARTITION BY cluster_id)
