-- uses: usable_runs
SELECT
    run_at,
    count(*) AS connections,
    count(*) FILTER (age <= 24) AS fresh,
    count(processed_at) FILTER (age > 24 OR age IS NULL) AS stale,
    count(*) FILTER (processed_at IS NULL) AS missing,
    max(age) AS max_age_hours
FROM usable_runs
LEFT JOIN (
    SELECT DISTINCT *, (epoch_us(processed_at) - epoch_us(ingested_at)) / 3.6e9 AS age
    FROM weather_runs
) USING (run_at, lat_round, lon_round)
GROUP BY run_at
