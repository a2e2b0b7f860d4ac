-- uses: staging_stations
SELECT DISTINCT ON (station_id)
    station_id, uuid, operator_id, operator_name, usage_type_id, number_of_points,
    is_recently_verified, title, address_line1, address_line2, town, state_or_province, postcode,
    country_id, country_iso_code, latitude, longitude, lat_round, lon_round, related_url,
    date_created, date_last_verified
FROM staging_stations
ORDER BY
    date_last_verified DESC NULLS LAST,
    date_last_status_update DESC NULLS LAST,
    valid_from DESC,
    connection_id NULLS LAST
