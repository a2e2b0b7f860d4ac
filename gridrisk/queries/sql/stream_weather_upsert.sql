-- uses: readings
SELECT
    md5(printf('%.1f,%.1f', lat_round, lon_round)) AS weather_zone_id,
    * EXCLUDE (line_id, landed_at),
    line_id
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY lat_round, lon_round ORDER BY ingested_at DESC NULLS LAST, line_id DESC
) = 1
