-- uses: status_steps
SELECT
    station_id,
    connection_id,
    min(scored_at) AS started_at,
    last(next_at ORDER BY scored_at) AS ended_at,
    count(*) AS offline_runs,
    (epoch_us(coalesce(ended_at, max(scored_at))) - epoch_us(started_at)) / 3.6e9 AS hours,
    first(condition ORDER BY scored_at) AS start_condition,
    max(risk_score) AS peak_risk_score,
    bool_and(previous_at IS NOT NULL) AS start_seen
FROM (
    SELECT *, count(*) FILTER (previous_offline IS NOT TRUE) OVER (
        PARTITION BY station_id, connection_id ORDER BY scored_at
    ) AS outage_no
    FROM status_steps
    WHERE offline
)
GROUP BY station_id, connection_id, outage_no
