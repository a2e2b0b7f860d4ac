-- uses: refreshed_stations
SELECT
    lat + 0 AS lat_round,
    lon + 0 AS lon_round,
    response['weather'][1]['main'] AS condition,
    round(response['main']['temp'] * 9 / 5 + 32, 2) AS temperature_f,
    response['wind']['speed'] AS wind_speed,
    CAST(response['main']['humidity'] AS DOUBLE) AS humidity,
    TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingested_at
FROM weather_feed
SEMI JOIN refreshed_stations ON lat = lat_round AND lon = lon_round
WHERE http_status = 200 AND response IS NOT NULL
