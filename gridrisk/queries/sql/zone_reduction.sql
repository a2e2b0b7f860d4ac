-- uses: staging_stations
SELECT
    count(DISTINCT station_id) AS stations,
    count(DISTINCT (lat_round + 0, lon_round + 0)) FILTER (lat_round + lon_round IS NOT NULL)
        AS zones,
    1 - zones / nullif(stations, 0) AS reduction
FROM staging_stations
