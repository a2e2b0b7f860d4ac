-- uses: usable_runs
SELECT
    operator_id,
    sum(if(works, span, 0)) / 3.6e9 AS up_hours,
    sum(if(works, 0, span)) / 3.6e9 AS down_hours,
    count(*) FILTER (works AND NOT works_next) AS failures,
    count(*) FILTER (works_next AND NOT works) AS repairs,
    up_hours / nullif(up_hours + down_hours, 0) AS availability,
    up_hours / nullif(failures, 0) AS hours_between_failures,
    down_hours / nullif(repairs, 0) AS hours_to_repair
FROM (
    SELECT
        operator_id,
        is_operational IS TRUE AS works,
        lead(is_operational IS TRUE) OVER in_time AS works_next,
        epoch_us(lead(run_at) OVER in_time) - epoch_us(run_at) AS span
    FROM usable_runs
    WINDOW in_time AS (PARTITION BY station_id, connection_id ORDER BY run_at)
)
WHERE span IS NOT NULL
GROUP BY operator_id
