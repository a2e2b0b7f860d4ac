-- uses: fact_station_status
-- Each history row beside the rows of its connection just before and after it.
SELECT
    *,
    is_operational IS NOT TRUE AS offline,
    lag(is_operational IS NOT TRUE) OVER in_time AS previous_offline,
    lag(scored_at) OVER in_time AS previous_at,
    lag(condition) OVER in_time AS previous_condition,
    lag(risk_score) OVER in_time AS previous_risk_score,
    lag(risk_band) OVER in_time AS previous_band,
    lead(is_operational IS NOT TRUE) OVER in_time AS next_offline,
    lead(scored_at) OVER in_time AS next_at
FROM fact_station_status
WINDOW in_time AS (PARTITION BY station_id, connection_id ORDER BY scored_at)
