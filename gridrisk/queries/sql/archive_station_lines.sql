SELECT
    (DATE '2026-03-01' - DATE '0001-01-01' + 1) * 1000000000000
        + row_number() OVER (ORDER BY feed_pos) AS line_id,
    station.ID AS station_id,
    station.UUID AS uuid
FROM station_feed
WHERE station.AddressInfo.Country.ISOCode = 'US'
