-- uses: changed_records
SELECT
    'ev/2026/03/01' AS folder,
    station.ID AS station_id,
    station.UUID AS uuid,
    station.AddressInfo.Title AS title,
    station.DateLastStatusUpdate AS status_update_text,
    CAST(len(station.Connections) AS INT) AS connection_entries
FROM changed_records
