-- uses: fact_station_status
WITH days AS (
    SELECT
        CAST(scored_at AS DATE) AS scored_date,
        condition,
        count(*) AS observations,
        count(*) FILTER (is_operational IS NOT TRUE) AS offline,
        offline / observations AS offline_rate,
        avg(risk_score) AS avg_risk_score
    FROM fact_station_status
    GROUP BY 1, 2
)
SELECT *, (
    SELECT sum(offline) / sum(observations)
    FROM days earlier
    WHERE earlier.condition IS NOT DISTINCT FROM days.condition
        AND days.scored_date - earlier.scored_date BETWEEN 0 AND 6
) AS offline_rate_7d
FROM days
