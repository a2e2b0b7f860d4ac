-- uses: stored_watermarks
SELECT station_feed.*
FROM station_feed
LEFT JOIN stored_watermarks ON state_key = 'state/ev_stations_last_ingestion.json'
WHERE station.AddressInfo.Country.ISOCode = 'US'
    AND (mark IS NULL OR modified_at > date_trunc('second', mark))
