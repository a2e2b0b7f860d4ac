-- uses: status_steps
SELECT
    station_id, connection_id, scored_at, previous_at, offline AS went_offline, condition,
    previous_condition, previous_risk_score
FROM status_steps
WHERE offline != previous_offline
