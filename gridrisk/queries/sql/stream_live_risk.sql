-- uses: silver_stations, silver_weather
WITH unscored AS (
    SELECT *
    FROM silver_stations
    LEFT JOIN silver_weather USING (lat_round, lon_round)
    WHERE NOT data_quality_error
)
SELECT
    station_id, connection_id, weather_zone_id, is_operational, power_kw, condition, temperature_f,
    wind_speed, risk_score, risk_band, est_revenue_at_risk
FROM ({{scores}})
