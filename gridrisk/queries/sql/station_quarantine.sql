SELECT
    station_id, connection_id, uuid, latitude, longitude, power_kw, valid_from,
    if(station_id IS NULL, ['no_station_id'], [])
        || if(latitude IS NULL, ['no_latitude'], [])
        || if(longitude IS NULL, ['no_longitude'], [])
        || if(power_kw < 0, ['negative_power'], []) AS reasons
FROM ev_stations
WHERE data_quality_error
