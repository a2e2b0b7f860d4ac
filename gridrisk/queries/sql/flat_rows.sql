-- uses: typed_records
SELECT
    * EXCLUDE (doc, element),
    try_cast(element ->> '$.ID' AS BIGINT) AS connection_id,
    try_cast(element ->> '$.ConnectionTypeID' AS BIGINT) AS connection_type_id,
    element ->> '$.ConnectionType.FormalName' AS connection_type_name,
    try_cast(element ->> '$.StatusTypeID' AS BIGINT) AS connection_status_type_id,
    try_cast(element ->> '$.LevelID' AS BIGINT) AS level_id,
    element ->> '$.Level.Description' AS level_description,
    try_cast(element ->> '$.Amps' AS DOUBLE) AS amps,
    try_cast(element ->> '$.Voltage' AS DOUBLE) AS voltage,
    try_cast(element ->> '$.PowerKW' AS DOUBLE) AS power_kw,
    try_cast(element ->> '$.CurrentTypeID' AS BIGINT) AS current_type_id,
    element ->> '$.CurrentType.Description' AS current_type_description,
    try_cast(element ->> '$.Quantity' AS BIGINT) AS quantity,
    CASE WHEN element IS NOT NULL THEN coalesce(
        connection_status_type_id = 50 AND json_type(element, '$.StatusTypeID') != 'VARCHAR', false
    ) END AS is_operational,
    round_even(latitude * 10, 0) / 10 + 0 AS lat_round,
    round_even(longitude * 10, 0) / 10 + 0 AS lon_round,
    station_id IS NULL
        OR coalesce(power_kw < 0, false)
        OR (doc ->> '$.AddressInfo.Latitude') IS NULL
        OR (doc ->> '$.AddressInfo.Longitude') IS NULL AS data_quality_error
FROM (
    SELECT
        *,
        unnest(json_extract(doc, '$.Connections[*]')) AS element,
        CAST(generate_subscripts(json_extract(doc, '$.Connections[*]'), 1) - 1 AS INT) AS element_no
    FROM typed_records
    UNION ALL
    SELECT *, NULL, NULL
    FROM typed_records
    WHERE coalesce(json_array_length(doc, '$.Connections'), 0) = 0
)
WHERE element_no IS NULL OR json_type(element) = 'OBJECT'
