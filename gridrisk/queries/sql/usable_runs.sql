SELECT DISTINCT * FROM station_runs WHERE is_current AND NOT data_quality_error
