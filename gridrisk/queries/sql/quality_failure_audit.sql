-- uses: staging_stations, dim_station, dim_weather, fct_risk
WITH models AS (
    SELECT 'stg_ev' AS model, ['station_id', 'latitude', 'longitude', 'lat_round', 'lon_round'] AS filled, *
    FROM staging_stations
    UNION ALL BY NAME
    SELECT 'stg_weather' AS model, ['lat_round', 'lon_round', 'temperature_f', 'condition'] AS filled, *
    FROM zone_weather
    UNION ALL BY NAME
    SELECT 'dim_station' AS model, ['station_id', 'latitude', 'longitude'] AS filled,
        'station_id' AS key_column, *
    FROM dim_station
    UNION ALL BY NAME
    SELECT 'dim_weather' AS model, ['weather_zone_id', 'temperature_f', 'condition'] AS filled,
        'weather_zone_id' AS key_column, 'condition' AS limited,
        ['Clear', 'Clouds', 'Rain', 'Snow', 'Thunderstorm'] AS allowed, *
    FROM dim_weather
    UNION ALL BY NAME
    SELECT 'fct_risk' AS model, ['station_id', 'risk_score', 'risk_band', 'est_revenue_at_risk'] AS filled,
        'connection_id' AS key_column, 'risk_band' AS limited, ['High', 'Medium', 'Low'] AS allowed, *
    FROM fct_risk
    UNION ALL BY NAME
    SELECT 'fact_station_status' AS model, ['station_id', 'risk_score', 'scored_at'] AS filled,
        * EXCLUDE (lat_round, lon_round)
    FROM fct_risk
), cases AS (
    SELECT *, unnest(filled) AS column_name, 'not_null' AS test, to_json(models) AS doc FROM models
    UNION ALL
    SELECT *, key_column, 'unique', to_json(models) FROM models WHERE key_column IS NOT NULL
    UNION ALL
    SELECT *, limited, 'accepted_values', to_json(models) FROM models WHERE limited IS NOT NULL
)
SELECT model, column_name, test, failing_value, station_id, connection_id, lat_round, lon_round
FROM (SELECT *, doc ->> column_name AS failing_value FROM cases)
QUALIFY CASE test
    WHEN 'not_null' THEN failing_value IS NULL
    WHEN 'accepted_values' THEN NOT list_contains(allowed, failing_value)
    ELSE count(failing_value) OVER (PARTITION BY model, test, failing_value) > 1
END
