-- uses: changed_records, new_readings, refreshed_stations, refreshed_weather
WITH sound AS (SELECT station_id FROM refreshed_stations WHERE NOT data_quality_error)
SELECT 'new_station_lines' AS dataset, count(*) AS row_count FROM changed_records
UNION ALL SELECT 'new_weather_lines', count(*) FROM new_readings
UNION ALL SELECT 'silver_stations', count(*) FROM refreshed_stations
UNION ALL SELECT 'landing_stations', count(*) FROM refreshed_stations
UNION ALL SELECT 'silver_weather', count(*) FROM refreshed_weather
UNION ALL SELECT 'landing_weather', count(*) FROM refreshed_weather
UNION ALL SELECT 'dim_weather', count(*) FROM refreshed_weather
UNION ALL SELECT 'dim_station', count(*) FROM (SELECT DISTINCT station_id FROM sound)
UNION ALL SELECT 'fct_risk', count(*) FROM sound
UNION ALL SELECT 'fact_station_status', count(*) FROM sound
