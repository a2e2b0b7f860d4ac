-- uses: changed_records, flat_rows
-- The latest row of each connection among the old lines and the newly landed records.
WITH elements AS (
    SELECT
        feed_pos,
        station,
        unnest(station.Connections) AS element,
        generate_subscripts(station.Connections, 1) AS element_no
    FROM changed_records
    UNION ALL
    SELECT feed_pos, station, NULL, NULL
    FROM changed_records
    WHERE coalesce(len(station.Connections), 0) = 0
), candidates AS (
    SELECT
        true AS is_new,
        feed_pos AS line_id,
        element_no,
        station.ID AS station_id,
        element.ID AS connection_id,
        date_trunc('second', try_cast(station.DateLastStatusUpdate AS TIMESTAMPTZ))
            AS date_last_status_update,
        CASE WHEN element IS NOT NULL THEN coalesce(element.StatusTypeID = 50, false) END
            AS is_operational,
        element.PowerKW AS power_kw,
        round_even(station.AddressInfo.Latitude * 10, 0) / 10 + 0 AS lat_round,
        round_even(station.AddressInfo.Longitude * 10, 0) / 10 + 0 AS lon_round,
        station_id IS NULL OR lat_round IS NULL OR lon_round IS NULL
            OR coalesce(power_kw < 0, false) AS data_quality_error
    FROM elements
    WHERE element_no IS NULL OR element IS NOT NULL
    UNION ALL
    SELECT
        false, line_id, element_no, station_id, connection_id, date_last_status_update,
        is_operational, power_kw, lat_round, lon_round, data_quality_error
    FROM flat_rows
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY station_id, connection_id
    ORDER BY date_last_status_update DESC NULLS LAST, is_new DESC, line_id DESC, element_no
) = 1
