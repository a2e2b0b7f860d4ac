-- uses: fact_station_status
SELECT
    power_score = 10 AS fast,
    condition,
    count(*) AS observations,
    avg(if(is_operational, 0, 1)) AS offline_rate,
    avg(temp_score) AS avg_temp_score,
    avg(wind_score) AS avg_wind_score,
    avg(risk_score) AS avg_risk_score,
    sum(est_revenue_at_risk) / nullif(sum(sum(est_revenue_at_risk)) OVER (), 0) AS revenue_share
FROM fact_station_status
GROUP BY 1, 2
