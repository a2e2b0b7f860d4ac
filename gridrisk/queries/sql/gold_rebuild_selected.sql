-- uses: fct_risk
SELECT
    run.at AS scored_at,
    risk_band,
    count(*) AS connections,
    CAST(sum(
        if(is_operational, 0, round(CAST(coalesce(power_kw, 0) AS DECIMAL(24, 9)) * run.rate, 2))
    ) AS DOUBLE) AS total_revenue_at_risk
FROM (
    SELECT *, unnest([
        {'at': TIMESTAMPTZ '2026-03-01 00:00:00+00', 'rate': 0.35},
        {'at': TIMESTAMPTZ '2026-03-01 06:00:00+00', 'rate': 0.42}
    ]) AS run
    FROM fct_risk
)
GROUP BY run.at, risk_band
