-- uses: staging_stations, dim_station, dim_weather, fct_risk
WITH nulls AS (
    SELECT 'stg_ev' AS model, count(*) - count(
        COLUMNS(['station_id', 'latitude', 'longitude', 'lat_round', 'lon_round'])
    ) AS "\0" FROM staging_stations
    UNION ALL BY NAME
    SELECT 'stg_weather' AS model, count(*) - count(
        COLUMNS(['lat_round', 'lon_round', 'temperature_f', 'condition'])
    ) AS "\0" FROM zone_weather
    UNION ALL BY NAME
    SELECT 'dim_station' AS model, count(*) - count(
        COLUMNS(['station_id', 'latitude', 'longitude'])
    ) AS "\0" FROM dim_station
    UNION ALL BY NAME
    SELECT 'dim_weather' AS model, count(*) - count(
        COLUMNS(['weather_zone_id', 'temperature_f', 'condition'])
    ) AS "\0" FROM dim_weather
    UNION ALL BY NAME
    SELECT 'fct_risk' AS model, count(*) - count(
        COLUMNS(['station_id', 'risk_score', 'risk_band', 'est_revenue_at_risk'])
    ) AS "\0" FROM fct_risk
    UNION ALL BY NAME
    SELECT 'fact_station_status' AS model, count(*) - count(
        COLUMNS(['station_id', 'risk_score', 'scored_at'])
    ) AS "\0" FROM fct_risk
), results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'dim_station', 'station_id', 'unique', count(station_id)
    FROM (SELECT station_id FROM dim_station GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_weather', 'weather_zone_id', 'unique', count(weather_zone_id)
    FROM (SELECT weather_zone_id FROM dim_weather GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_risk', 'risk_band', 'accepted_values', count(DISTINCT risk_band)
    FROM fct_risk
    WHERE risk_band NOT IN ('High', 'Medium', 'Low')
)
SELECT *, failures = 0 AS passed FROM results
