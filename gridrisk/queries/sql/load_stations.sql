SELECT * EXCLUDE (run_at)
FROM station_runs
WHERE CAST(run_at AS DATE) = (SELECT CAST(max(run_at) AS DATE) FROM station_runs)
