-- uses: fct_risk
SELECT
    ['town', 'state', 'country', 'all'][
        1 + grouping(country_iso_code) + grouping(state_or_province) + grouping(town)
    ] AS level,
    country_iso_code,
    state_or_province,
    town,
    count(*) AS connections,
    count(DISTINCT station_id) AS stations,
    count(*) FILTER (risk_band = 'High') AS high_connections,
    avg(risk_score) AS avg_risk_score,
    CAST(sum(CAST(est_revenue_at_risk AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue_at_risk
FROM (
    SELECT
        station_id, risk_band, risk_score, est_revenue_at_risk,
        nullif(translate(
            trim(COLUMNS(['country_iso_code', 'state_or_province', 'town']), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), '') AS "\0"
    FROM fct_risk
)
GROUP BY ROLLUP (country_iso_code, state_or_province, town)
HAVING count(*) > 0
