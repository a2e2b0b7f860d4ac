-- uses: fct_risk
SELECT
    scenario,
    risk_band,
    if(points >= high_from, 'High', if(points >= medium_from, 'Medium', 'Low')) AS new_band,
    count(*) AS connections,
    avg(least(points, 100)) AS avg_new_score
FROM (
    SELECT
        'documented' AS scenario, risk_band, 40 AS high_from, 20 AS medium_from,
        risk_score - power_score + if(power_kw > 150, 30, if(power_kw > 50, 20, 0)) AS points
    FROM fct_risk
    UNION ALL
    SELECT 'wind_mph', risk_band, 60, 30, risk_score - wind_score + if(wind_speed > 8.9408, 20, 0)
    FROM fct_risk
)
GROUP BY ALL
