-- uses: placed_stations
-- Haversine distances between all stations whose latitudes are less than about 6 km apart.
SELECT
    here.station_id,
    there.station_id AS other_id,
    there.works AS other_works,
    here.operator_id IS NOT DISTINCT FROM there.operator_id AS same_operator,
    CAST(floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
        sin((there.lat - here.lat) / 2) ** 2
        + cos(here.lat) * cos(there.lat) * sin((there.lon - here.lon) / 2) ** 2
    )))) AS INT) AS distance_m
FROM placed_stations here
JOIN placed_stations there ON there.lat BETWEEN here.lat - 0.001 AND here.lat + 0.001
