-- uses: load_errors
SELECT *
FROM load_errors
ORDER BY run_at DESC, table_name, station_id, connection_id, lat_round, lon_round, column_name
LIMIT 10
