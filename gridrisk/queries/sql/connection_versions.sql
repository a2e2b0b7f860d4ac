SELECT
    station_id,
    connection_id,
    CAST(row_number() OVER in_time AS INT) AS version,
    is_operational, power_kw, operator_id, title, latitude, longitude,
    run_at AS valid_from,
    lead(run_at) OVER in_time AS valid_to,
    lead(run_at) OVER in_time IS NULL AS is_current
FROM (
    SELECT *, (is_operational, power_kw, operator_id, title, latitude, longitude) AS tracked
    FROM (SELECT DISTINCT * FROM station_runs)
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY station_id, connection_id ORDER BY run_at)
)
WINDOW in_time AS (PARTITION BY station_id, connection_id ORDER BY run_at)
