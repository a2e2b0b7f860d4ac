-- uses: outage_episodes
SELECT *, product(1 - repaired / at_risk) OVER (PARTITION BY start_condition ORDER BY outage_days)
    AS still_offline
FROM (
    SELECT
        start_condition,
        outage_days,
        CAST(sum(count(*)) OVER (PARTITION BY start_condition ORDER BY outage_days DESC) AS BIGINT)
            AS at_risk,
        count(ended_at) AS repaired,
        count(*) - count(ended_at) AS unfinished
    FROM (SELECT *, CAST(floor(hours / 24 + 0.5) AS INT) AS outage_days FROM outage_episodes)
    WHERE start_seen
    GROUP BY start_condition, outage_days
)
