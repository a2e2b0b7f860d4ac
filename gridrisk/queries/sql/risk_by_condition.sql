-- uses: fct_risk
-- Sums are taken in millionths, so that each mean is rounded exactly.
SELECT
    condition,
    n AS station_connections,
    (20 * points + n) // (2 * n) / 10 AS avg_risk_score,
    sign(heat) * ((abs(heat) + 50000 * heats) // (100000 * heats)) / 10 AS avg_temp_f,
    sign(wind) * ((abs(wind) + 50000 * winds) // (100000 * winds)) / 10 AS avg_wind_speed
FROM (
    SELECT
        condition,
        count(*) AS n,
        sum(risk_score) AS points,
        sum(CAST(temperature_f * 1e6 AS BIGINT)) AS heat,
        count(temperature_f) AS heats,
        sum(CAST(wind_speed * 1e6 AS BIGINT)) AS wind,
        count(wind_speed) AS winds
    FROM fct_risk
    GROUP BY ALL
)
ORDER BY avg_risk_score DESC
