-- uses: distinct_readings
SELECT
    lat_round,
    lon_round,
    ingested_at AS silent_since,
    lead(ingested_at) OVER (PARTITION BY lat_round, lon_round ORDER BY ingested_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at)) / 3.6e9
        AS hours
FROM (SELECT DISTINCT lat_round, lon_round, ingested_at FROM distinct_readings)
QUALIFY hours > 60
