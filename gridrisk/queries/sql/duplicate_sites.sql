-- uses: station_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id, other_id FROM station_distances WHERE same_operator AND distance_m <= 50
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.station_id, links.other_id
    FROM reachable
    JOIN links ON links.station_id = reachable.other_id
)
SELECT station_id, min(other_id) AS site_id, count(*) AS site_size
FROM reachable
GROUP BY station_id
HAVING count(*) > 1
