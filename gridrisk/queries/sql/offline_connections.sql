-- uses: fct_risk
SELECT
    station_id, connection_id, title, town, state_or_province, power_kw, condition, risk_score,
    est_revenue_at_risk
FROM fct_risk
WHERE is_operational IS NOT TRUE
ORDER BY est_revenue_at_risk DESC
