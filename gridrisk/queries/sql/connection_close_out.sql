-- uses: repair_stations, silver_stations
WITH added AS (
    SELECT incoming.*
    FROM silver_stations incoming
    LEFT JOIN repair_stations kept
        ON incoming.station_id IS NOT DISTINCT FROM kept.station_id
        AND incoming.connection_id IS NOT DISTINCT FROM kept.connection_id
    WHERE kept.valid_from IS NULL
        OR incoming.date_last_status_update > coalesce(kept.date_last_status_update, '-infinity')
)
SELECT kept.* REPLACE (added.valid_from AS valid_to, added.valid_from IS NULL AS is_current)
FROM repair_stations kept
LEFT JOIN added
    ON added.station_id IS NOT DISTINCT FROM kept.station_id
    AND added.connection_id IS NOT DISTINCT FROM kept.connection_id
UNION ALL
SELECT * FROM added
