-- uses: flat_rows
WITH reports AS (
    SELECT DISTINCT ON (station_id, connection_id, line_id)
        station_id, connection_id, line_id, is_operational, date_last_status_update AS changed_at
    FROM flat_rows
    WHERE station_id IS NOT NULL AND connection_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY element_no
), accepted AS (
    SELECT *
    FROM reports
    WHERE NOT EXISTS (
        SELECT 1
        FROM reports earlier
        WHERE earlier.station_id = reports.station_id
            AND earlier.connection_id = reports.connection_id
            AND earlier.line_id < reports.line_id
            AND earlier.changed_at >= reports.changed_at
    )
)
SELECT
    station_id,
    connection_id,
    changed_at,
    lag(changed_at) OVER in_order AS previous_at,
    if(is_operational, 'up', 'down') AS alert,
    line_id
FROM accepted
WINDOW in_order AS (PARTITION BY station_id, connection_id ORDER BY line_id)
QUALIFY is_operational != lag(is_operational) OVER in_order
