-- uses: raw_json, flat_rows, silver_stations, typed_weather, readings, silver_weather
SELECT
    'station' AS source,
    (SELECT count(DISTINCT file_key) FROM station_lines WHERE ends_with(file_key, '.json'))
        AS files,
    (SELECT count(*) FROM raw_json WHERE source = 'station' AND json_valid(readable)) AS json_lines,
    (SELECT count(*) FROM flat_rows) AS flat_rows,
    (SELECT count(*) FROM flat_rows WHERE data_quality_error) AS bad_rows,
    (SELECT count(*) FROM flat_rows) - (SELECT count(*) FROM silver_stations) AS duplicates_removed,
    (SELECT count(*) FROM silver_stations) AS rows_out
UNION ALL
SELECT
    'weather',
    (SELECT count(DISTINCT file_key) FROM weather_lines WHERE ends_with(file_key, '.json')),
    (SELECT count(*) FROM raw_json WHERE source = 'weather' AND json_valid(readable)),
    (SELECT count(*) FROM typed_weather),
    (SELECT count(*) FROM typed_weather) - (SELECT count(*) FROM readings),
    (SELECT count(*) FROM readings) - (SELECT count(*) FROM silver_weather),
    (SELECT count(*) FROM silver_weather)
