-- uses: staging_stations, dim_station, dim_weather, fct_risk
SELECT *
FROM (
    VALUES
        ('public', 'ev_stations', 'table', 41, (SELECT count(*) FROM ev_stations)),
        ('public', 'weather', 'table', 10, (SELECT count(*) FROM zone_weather)),
        ('staging', 'stg_ev', 'view', 40, (SELECT count(*) FROM staging_stations)),
        ('staging', 'stg_weather', 'view', 10, (SELECT count(*) FROM zone_weather)),
        ('gold', 'dim_station', 'table', 22, (SELECT count(*) FROM dim_station)),
        ('gold', 'dim_weather', 'table', 11, (SELECT count(*) FROM dim_weather)),
        ('gold', 'fct_risk', 'table', 33, (SELECT count(*) FROM fct_risk)),
        ('gold', 'fact_station_status', 'table', 17, (SELECT count(*) FROM fct_risk))
) relations(schema_name, table_name, kind, column_count, row_count)
