-- uses: fct_risk
WITH chosen AS (
    SELECT true AS filtered, * FROM fct_risk
    UNION ALL
    SELECT false, * REPLACE (NULL AS condition) FROM fct_risk
), marked AS (
    SELECT *, station_id IS NOT NULL AND row_number() OVER (
        PARTITION BY filtered, condition, station_id ORDER BY risk_score DESC
    ) = 1 AS is_peak
    FROM chosen
)
SELECT
    filtered,
    condition,
    count(*) AS connections,
    count(*) FILTER (is_operational IS NOT TRUE) AS offline_connections,
    count(*) FILTER (risk_band = 'High') AS high,
    count(*) FILTER (risk_band = 'Medium') AS medium,
    count(*) FILTER (risk_band = 'Low') AS low,
    CAST(sum(CAST(est_revenue_at_risk AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue_at_risk,
    (20 * sum(risk_score) + count(*)) // (2 * count(*)) / 10 AS avg_risk_score,
    coalesce(list(station_id ORDER BY risk_score DESC, station_id) FILTER (is_peak), [])[:10]
        AS top_stations
FROM marked
GROUP BY filtered, condition
