-- uses: placed_stations, station_distances
SELECT DISTINCT ON (station_id) station_id, other_id AS backup_station_id, distance_m
FROM placed_stations
LEFT JOIN (SELECT * FROM station_distances WHERE other_works AND distance_m <= 5000)
    USING (station_id)
WHERE NOT works
ORDER BY distance_m, other_id
