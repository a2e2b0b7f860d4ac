-- uses: staging_stations, dim_station, dim_weather, fct_risk
SELECT 'no_zone' AS check_name, count(*) AS findings FROM fct_risk WHERE weather_zone_id IS NULL
UNION ALL
SELECT 'zone_without_weather', count(weather_zone_id)
FROM fct_risk ANTI JOIN dim_weather USING (weather_zone_id)
UNION ALL
SELECT 'unused_zone', count(*) FROM dim_weather ANTI JOIN fct_risk USING (weather_zone_id)
UNION ALL
SELECT 'join_fan_out', count(*) - (SELECT count(*) FROM staging_stations) FROM fct_risk
UNION ALL
SELECT 'repeated_connection', count(*) - count(DISTINCT (station_id, connection_id)) FROM fct_risk
UNION ALL
SELECT 'station_zone_differs', count(*)
FROM fct_risk risk
JOIN dim_station home ON risk.station_id IS NOT DISTINCT FROM home.station_id
WHERE risk.lat_round IS DISTINCT FROM home.lat_round
    OR risk.lon_round IS DISTINCT FROM home.lon_round
