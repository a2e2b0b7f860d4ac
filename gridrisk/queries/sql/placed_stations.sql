-- uses: staging_stations, dim_station
SELECT
    station_id,
    operator_id,
    radians(latitude) AS lat,
    radians(longitude) AS lon,
    EXISTS (
        SELECT 1 FROM staging_stations own
        WHERE own.station_id = dim_station.station_id AND is_operational
    ) AS works
FROM dim_station
WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
