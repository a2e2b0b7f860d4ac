-- uses: load_stations, load_weather
WITH connections AS (
    SELECT DISTINCT ON (station_id, connection_id) *
    FROM load_stations
    ORDER BY date_last_status_update DESC NULLS LAST, valid_from DESC
), staged AS (
    SELECT station_id FROM connections WHERE is_current AND NOT data_quality_error
), zones AS (
    SELECT DISTINCT lat_round, lon_round FROM load_weather
)
SELECT *
FROM (
    VALUES
        ('public', 'ev_stations', 'table', 41, (SELECT count(*) FROM connections)),
        ('public', 'weather', 'table', 10, (SELECT count(*) FROM zones)),
        ('staging', 'stg_ev', 'view', 40, (SELECT count(*) FROM staged)),
        ('staging', 'stg_weather', 'view', 10, (SELECT count(*) FROM zones)),
        ('gold', 'dim_station', 'table', 22, (SELECT count(DISTINCT [station_id]) FROM staged)),
        ('gold', 'dim_weather', 'table', 11, (SELECT count(*) FROM zones)),
        ('gold', 'fct_risk', 'table', 33, (SELECT count(*) FROM staged)),
        ('gold', 'fact_station_status', 'table', 17, (SELECT count(*) FROM staged))
) relations(schema_name, table_name, kind, column_count, row_count)
