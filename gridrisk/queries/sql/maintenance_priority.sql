-- uses: fct_risk
SELECT
    rank() OVER (ORDER BY risk_score DESC) AS priority,
    station_id, connection_id, title, town, state_or_province, condition, temperature_f,
    wind_speed, is_operational, risk_score, risk_band
FROM fct_risk
ORDER BY priority
