-- uses: fct_risk
SELECT
    station_id, connection_id, title, town, state_or_province, condition, temperature_f,
    wind_speed, risk_score, risk_band, est_revenue_at_risk
FROM fct_risk
ORDER BY risk_score DESC, 1, 2, 3, 4, 5, 6, 7, 8, est_revenue_at_risk
LIMIT 10
