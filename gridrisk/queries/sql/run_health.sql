WITH runs AS (
    SELECT
        run_at,
        count(valid_from) AS connections,
        count(*) FILTER (data_quality_error) AS flagged,
        count(processed_at) AS zones
    FROM (SELECT * FROM station_runs UNION BY NAME SELECT * FROM weather_runs)
    GROUP BY run_at
)
SELECT
    *,
    (epoch_us(run_at) - epoch_us(lag(run_at) OVER in_time)) / 3.6e9 AS hours_since_previous,
    if(hours_since_previous > 36, ['missed_run'], [])
        || if(connections = 0, ['no_stations'], [])
        || if(zones = 0, ['no_weather'], [])
        || if(connections < 0.9 * lag(connections) OVER in_time, ['fewer_connections'], [])
        || if(zones < 0.9 * lag(zones) OVER in_time, ['fewer_zones'], [])
        || if(flagged > 0.05 * connections, ['many_flagged'], []) AS alerts
FROM runs
WINDOW in_time AS (ORDER BY run_at)
