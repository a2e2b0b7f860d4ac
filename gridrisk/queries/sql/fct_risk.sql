-- uses: staging_stations
WITH unscored AS (
    SELECT * FROM staging_stations LEFT JOIN zone_weather USING (lat_round, lon_round)
)
SELECT
    station_id, connection_id, title, address_line1, town, state_or_province, postcode,
    country_iso_code, latitude, longitude, lat_round, lon_round, operator_name, power_kw,
    connection_type_name, level_id, is_operational, date_last_status_update, temperature_c,
    temperature_f, condition, condition_description, wind_speed, humidity, weather_zone_id,
    weather_score, temp_score, wind_score, power_score, risk_score, risk_band, est_revenue_at_risk,
    TIMESTAMPTZ '2026-03-01 00:00:00+00' AS scored_at
FROM ({{scores}})
