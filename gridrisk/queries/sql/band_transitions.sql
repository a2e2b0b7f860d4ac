-- uses: status_steps
SELECT
    previous_band AS from_band,
    risk_band AS to_band,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_band) AS share,
    avg(risk_score - previous_risk_score) AS avg_score_change
FROM status_steps
WHERE previous_at IS NOT NULL
GROUP BY previous_band, risk_band
