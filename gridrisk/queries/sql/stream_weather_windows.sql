-- uses: distinct_readings
SELECT
    lat_round,
    lon_round,
    date_trunc('day', ingested_at) - to_hours(24 * days_back) AS window_start,
    count(*) AS readings,
    count(*) FILTER (condition IN ('Thunderstorm', 'Snow')) AS storm_readings,
    min(temperature_f) AS min_temp_f,
    max(temperature_f) AS max_temp_f,
    max(wind_speed) AS max_wind_speed
FROM (SELECT *, unnest([0, 1, 2]) AS days_back FROM distinct_readings)
GROUP BY ALL
