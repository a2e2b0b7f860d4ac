WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY run_at, lat_round, lon_round) AS cell
    FROM (
        SELECT DISTINCT
            run_at, lat_round, lon_round, condition, wind_speed,
            dense_rank() OVER (ORDER BY run_at) AS run_no
        FROM weather_runs
    )
    WHERE condition IN ('Thunderstorm', 'Snow') OR wind_speed > 20
), touches AS MATERIALIZED (
    SELECT here.cell, there.cell AS other
    FROM cells here
    JOIN cells there
        ON here.run_no = there.run_no
        AND abs(here.lat_round - there.lat_round) < 0.15
        AND abs(here.lon_round - there.lon_round) < 0.15
    UNION ALL
    SELECT here.cell, there.cell
    FROM cells here
    JOIN cells there USING (lat_round, lon_round)
    WHERE abs(here.run_no - there.run_no) = 1
), reached AS (
    SELECT cell AS origin, cell FROM touches GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touches USING (cell) WHERE other > origin
)
SELECT
    min(run_at) AS first_run_at,
    arg_min(lat_round, cell) AS lat_round,
    arg_min(lon_round, cell) AS lon_round,
    max(run_at) AS last_run_at,
    count(*) AS cells,
    count(DISTINCT (lat_round + 0, lon_round + 0)) AS zones,
    max(wind_speed) AS peak_wind
FROM cells
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
