-- uses: fct_risk
SELECT
    CAST(sum(CAST(est_revenue_at_risk AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue_at_risk,
    count(*) AS total_station_connections,
    count(*) FILTER (is_operational IS NOT TRUE) AS offline_connections
FROM fct_risk
