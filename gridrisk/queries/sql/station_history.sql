-- uses: fact_station_status
SELECT
    station_id, connection_id, scored_at, risk_score, risk_band, condition, temperature_f,
    is_operational, est_revenue_at_risk
FROM fact_station_status
ORDER BY station_id NULLS LAST, scored_at DESC, connection_id NULLS LAST
LIMIT 50
