SELECT * EXCLUDE (data_quality_error) FROM ev_stations WHERE is_current AND NOT data_quality_error
