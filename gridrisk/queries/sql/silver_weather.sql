-- uses: stream_weather_upsert
SELECT * EXCLUDE (weather_zone_id, line_id), TIMESTAMPTZ '2026-03-01 00:00:00+00' AS processed_at
FROM stream_weather_upsert
