-- uses: readings
SELECT DISTINCT lat_round, lon_round, ingested_at, condition, temperature_f, wind_speed
FROM readings
WHERE ingested_at IS NOT NULL
