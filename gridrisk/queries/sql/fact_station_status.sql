-- uses: usable_runs
WITH unscored AS (
    SELECT *
    FROM usable_runs
    LEFT JOIN (SELECT DISTINCT * FROM weather_runs) USING (run_at, lat_round, lon_round)
)
SELECT
    station_id, connection_id, weather_zone_id, is_operational, risk_score, risk_band,
    est_revenue_at_risk, weather_score, temp_score, wind_score, power_score, condition,
    temperature_f, wind_speed, humidity, date_last_status_update, run_at AS scored_at
FROM ({{scores}})
