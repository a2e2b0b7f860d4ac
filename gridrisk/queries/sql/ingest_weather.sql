-- uses: zone_footprint
SELECT
    lat_round,
    lon_round,
    lat IS NOT NULL AS landed,
    CASE WHEN lat IS NOT NULL THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' END AS ingested_at,
    response['main']['temp'] AS temperature_c,
    response['wind']['speed'] AS wind_speed
FROM zone_footprint
LEFT JOIN (SELECT * FROM weather_feed WHERE http_status = 200 AND response IS NOT NULL)
    ON lat = lat_round AND lon = lon_round
