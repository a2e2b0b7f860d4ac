SELECT DISTINCT ON (station_id, connection_id) *
FROM ev_stations
ORDER BY date_last_status_update DESC NULLS LAST, valid_from DESC
