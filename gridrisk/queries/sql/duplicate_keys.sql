(
    SELECT
        'ev_stations' AS table_name, station_id, connection_id,
        CAST(NULL AS DOUBLE) AS lat_round, CAST(NULL AS DOUBLE) AS lon_round, count(*) AS copies
    FROM ev_stations
    GROUP BY station_id, connection_id
    HAVING copies > 1
    ORDER BY copies DESC, station_id NULLS LAST, connection_id NULLS LAST
    LIMIT 10
)
UNION ALL
(
    SELECT 'zone_weather', NULL, NULL, lat_round, lon_round, count(*) AS copies
    FROM zone_weather
    GROUP BY lat_round, lon_round
    HAVING copies > 1
    ORDER BY copies DESC, lat_round, lon_round
    LIMIT 10
)
