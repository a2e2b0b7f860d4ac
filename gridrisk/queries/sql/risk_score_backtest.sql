-- uses: status_steps
SELECT
    *,
    failures / cases AS failure_rate,
    failure_rate / nullif(sum(failures) OVER () / sum(cases) OVER (), 0) AS lift,
    sum(failures) OVER alerted / sum(cases) OVER alerted AS alert_precision,
    sum(failures) OVER alerted / nullif(sum(failures) OVER (), 0) AS alert_recall
FROM (
    SELECT risk_score, count(*) AS cases, count(*) FILTER (next_offline) AS failures
    FROM status_steps
    WHERE NOT offline AND next_at IS NOT NULL
    GROUP BY risk_score
)
WINDOW alerted AS (ORDER BY risk_score DESC)
