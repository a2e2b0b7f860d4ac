-- uses: usable_runs
WITH zones AS (
    SELECT
        run_at,
        lat_round,
        lon_round,
        sum(if(is_operational AND power_kw > 0, power_kw, 0)) AS working_kw,
        sum(if(is_operational IS NOT TRUE AND power_kw > 0, power_kw, 0)) AS offline_kw
    FROM usable_runs
    WHERE lat_round IS NOT NULL AND lon_round IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.*,
    sum(near.working_kw) AS nearby_working_kw,
    own.offline_kw / nullif(sum(near.working_kw), 0) AS strain
FROM zones own
JOIN zones near
    ON near.run_at = own.run_at
    AND abs(near.lat_round - own.lat_round) < 0.15
    AND abs(near.lon_round - own.lon_round) < 0.15
GROUP BY 1, 2, 3, 4, 5
