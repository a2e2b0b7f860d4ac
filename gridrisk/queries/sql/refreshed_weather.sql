-- uses: new_readings, silver_weather
SELECT *
FROM (
    SELECT *, true AS is_new FROM new_readings
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM silver_weather
)
QUALIFY row_number() OVER (
    PARTITION BY lat_round, lon_round ORDER BY ingested_at DESC NULLS LAST, is_new DESC
) = 1
