-- uses: staging_stations
SELECT * REPLACE (list_filter(null_columns, lambda name: name IS NOT NULL) AS null_columns)
FROM (
    SELECT 'stg_ev' AS model, station_id, connection_id, lat_round, lon_round, [
        if(station_id IS NULL, 'station_id', NULL),
        if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL),
        if(lat_round IS NULL, 'lat_round', NULL),
        if(lon_round IS NULL, 'lon_round', NULL)
    ] AS null_columns
    FROM staging_stations
    UNION ALL
    SELECT 'stg_weather', NULL, NULL, lat_round, lon_round, [
        if(lat_round IS NULL, 'lat_round', NULL),
        if(lon_round IS NULL, 'lon_round', NULL),
        if(temperature_f IS NULL, 'temperature_f', NULL),
        if(condition IS NULL, 'condition', NULL)
    ]
    FROM zone_weather
)
WHERE list_count(null_columns) > 0
