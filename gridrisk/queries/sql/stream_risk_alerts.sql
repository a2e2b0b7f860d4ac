-- uses: distinct_readings, repair_stations
WITH unscored AS (
    SELECT *
    FROM distinct_readings
    JOIN repair_stations USING (lat_round, lon_round)
    WHERE is_current AND NOT data_quality_error
)
SELECT
    lat_round, lon_round, ingested_at, condition, temperature_f, wind_speed,
    count(*) AS high_connections,
    sum(coalesce(power_kw, 0)) AS high_kw,
    max(risk_score) AS peak_risk_score
FROM ({{scores}})
WHERE risk_band = 'High'
GROUP BY ALL
