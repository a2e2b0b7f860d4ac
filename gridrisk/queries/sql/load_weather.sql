SELECT * EXCLUDE (run_at)
FROM weather_runs
WHERE CAST(run_at AS DATE) = (SELECT CAST(max(run_at) AS DATE) FROM weather_runs)
