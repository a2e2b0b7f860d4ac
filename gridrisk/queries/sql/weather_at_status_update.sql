-- uses: usable_runs
SELECT updates.*, ingested_at, condition, temperature_f, wind_speed
FROM (
    SELECT DISTINCT station_id, lat_round, lon_round, date_last_status_update
    FROM usable_runs
    WHERE station_id + lat_round + lon_round IS NOT NULL AND date_last_status_update IS NOT NULL
) updates
LEFT JOIN weather_runs known
    ON known.lat_round = updates.lat_round
    AND known.lon_round = updates.lon_round
    AND ingested_at <= date_last_status_update
QUALIFY row_number() OVER (
    PARTITION BY station_id, updates.lat_round, updates.lon_round, date_last_status_update
    ORDER BY ingested_at DESC, run_at DESC
) = 1
