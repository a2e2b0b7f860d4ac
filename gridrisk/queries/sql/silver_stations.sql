-- uses: stream_station_upsert
SELECT
    * EXCLUDE (line_id),
    TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from,
    CAST(NULL AS TIMESTAMPTZ) AS valid_to,
    true AS is_current
FROM stream_station_upsert
