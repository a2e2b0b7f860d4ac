-- uses: refreshed_stations, refreshed_weather
WITH unscored AS (
    SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS scored_at
    FROM refreshed_stations
    LEFT JOIN refreshed_weather USING (lat_round, lon_round)
    WHERE NOT data_quality_error
)
SELECT
    station_id, connection_id, weather_zone_id, is_operational, risk_score, risk_band,
    est_revenue_at_risk, weather_score, temp_score, wind_score, power_score, condition,
    temperature_f, wind_speed, humidity, date_last_status_update, scored_at
FROM ({{scores}})
