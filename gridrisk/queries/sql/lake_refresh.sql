-- uses: refreshed_stations, refreshed_weather
SELECT
    lat_round,
    lon_round,
    count(*) AS connections,
    count(*) FILTER (data_quality_error) AS flagged,
    condition,
    temperature_f,
    ingested_at
FROM refreshed_stations
LEFT JOIN refreshed_weather USING (lat_round, lon_round)
WHERE lat_round IS NOT NULL AND lon_round IS NOT NULL
GROUP BY ALL
