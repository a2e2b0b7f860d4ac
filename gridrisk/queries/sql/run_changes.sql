WITH runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT run_at FROM station_runs)
    QUALIFY previous_run_at IS NOT NULL
), snapshots AS (
    SELECT DISTINCT
        run_at AS taken_at,
        station_id,
        connection_id,
        struct_pack(*COLUMNS(* EXCLUDE (run_at, valid_from, valid_to, is_current))) AS content
    FROM station_runs
), compared AS (
    SELECT
        run_at,
        previous_run_at,
        any_value(content) FILTER (taken_at = run_at) AS later,
        any_value(content) FILTER (taken_at = previous_run_at) AS earlier
    FROM runs
    JOIN snapshots ON taken_at IN (run_at, previous_run_at)
    GROUP BY run_at, previous_run_at, station_id, connection_id
)
SELECT
    run_at,
    previous_run_at,
    count(*) FILTER (earlier IS NULL) AS added,
    count(*) FILTER (later IS NULL) AS removed,
    count(*) FILTER (later IS DISTINCT FROM earlier) - added - removed AS changed,
    count(*) FILTER (later IS NOT DISTINCT FROM earlier) AS unchanged
FROM compared
GROUP BY run_at, previous_run_at
