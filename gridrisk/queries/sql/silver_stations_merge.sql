-- uses: repair_stations, flat_rows
SELECT * EXCLUDE (step, line_id, element_no, landed_at)
FROM (
    SELECT *, 0 AS step FROM repair_stations
    UNION ALL BY NAME
    SELECT
        *,
        TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from,
        true AS is_current,
        if(landed_at < TIMESTAMPTZ '2026-02-22 00:00:00+00', 1, 2) AS step
    FROM flat_rows
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, connection_id
    ORDER BY date_last_status_update DESC NULLS LAST, step DESC, line_id DESC, element_no
) = 1
