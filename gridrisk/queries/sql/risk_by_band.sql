-- uses: fct_risk
SELECT
    risk_band,
    count(*) AS stations,
    (20 * sum(risk_score) + count(*)) // (2 * count(*)) / 10 AS avg_risk_score,
    CAST(sum(CAST(est_revenue_at_risk AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue_at_risk
FROM fct_risk
GROUP BY ALL
ORDER BY avg_risk_score DESC
