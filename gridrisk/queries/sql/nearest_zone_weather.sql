-- uses: staging_stations, dim_weather
WITH uncovered AS (
    SELECT lat_round, lon_round FROM staging_stations WHERE lat_round + lon_round IS NOT NULL
    EXCEPT
    SELECT lat_round, lon_round FROM dim_weather
)
SELECT
    own.*,
    donor.lat_round AS donor_lat,
    donor.lon_round AS donor_lon,
    CAST(100 * ((donor_lat - own.lat_round) ** 2 + (donor_lon - own.lon_round) ** 2) AS INT)
        AS squared_steps,
    condition,
    temperature_f,
    wind_speed
FROM uncovered own
LEFT JOIN dim_weather donor
    ON (donor.lat_round - own.lat_round) ** 2 + (donor.lon_round - own.lon_round) ** 2 < 0.255
QUALIFY row_number() OVER (
    PARTITION BY own.lat_round, own.lon_round ORDER BY squared_steps, donor_lat, donor_lon
) = 1
