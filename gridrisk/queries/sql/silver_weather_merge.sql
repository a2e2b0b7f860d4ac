-- uses: repair_weather, readings, stored_watermarks
SELECT * EXCLUDE (line_id, landed_at)
FROM (
    SELECT * FROM repair_weather
    UNION ALL BY NAME
    SELECT readings.*, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS processed_at
    FROM readings
    LEFT JOIN stored_watermarks ON state_key = 'state/weather_last_ingestion.json'
    WHERE landed_at > coalesce(mark, processed_at - to_hours(7 * 24)) AND landed_at <= processed_at
)
QUALIFY row_number() OVER (
    PARTITION BY lat_round, lon_round ORDER BY ingested_at DESC NULLS LAST, line_id DESC NULLS LAST
) = 1
