SELECT
    lat AS lat_round,
    lon AS lon_round,
    min(run_at) AS first_run_at,
    max(run_at) AS last_run_at,
    count(DISTINCT station_id) AS stations
FROM (
    SELECT
        station_id,
        run_at,
        coalesce(lat_round, round_even(latitude * 10, 0) / 10) + 0 AS lat,
        coalesce(lon_round, round_even(longitude * 10, 0) / 10) + 0 AS lon
    FROM station_runs
)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon
ORDER BY lat, lon
