-- uses: station_docs
SELECT
    line_id,
    landed_at,
    doc,
    try_cast(doc ->> '$.ID' AS BIGINT) AS station_id,
    doc ->> '$.UUID' AS uuid,
    try_cast(doc ->> '$.OperatorID' AS BIGINT) AS operator_id,
    doc ->> '$.OperatorInfo.Title' AS operator_name,
    try_cast(doc ->> '$.UsageTypeID' AS BIGINT) AS usage_type_id,
    try_cast(doc ->> '$.StatusTypeID' AS BIGINT) AS status_type_id,
    try_cast(doc ->> '$.NumberOfPoints' AS BIGINT) AS number_of_points,
    try_cast(doc ->> '$.IsRecentlyVerified' AS BOOLEAN) AS is_recently_verified,
    date_trunc('second', try_cast(doc ->> '$.DateCreated' AS TIMESTAMPTZ)) AS date_created,
    date_trunc('second', try_cast(doc ->> '$.DateLastVerified' AS TIMESTAMPTZ))
        AS date_last_verified,
    date_trunc('second', try_cast(doc ->> '$.DateLastStatusUpdate' AS TIMESTAMPTZ))
        AS date_last_status_update,
    doc ->> '$.AddressInfo.Title' AS title,
    doc ->> '$.AddressInfo.AddressLine1' AS address_line1,
    doc ->> '$.AddressInfo.AddressLine2' AS address_line2,
    doc ->> '$.AddressInfo.Town' AS town,
    doc ->> '$.AddressInfo.StateOrProvince' AS state_or_province,
    doc ->> '$.AddressInfo.Postcode' AS postcode,
    try_cast(doc ->> '$.AddressInfo.CountryID' AS BIGINT) AS country_id,
    doc ->> '$.AddressInfo.Country.ISOCode' AS country_iso_code,
    try_cast(doc ->> '$.AddressInfo.Latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> '$.AddressInfo.Longitude' AS DOUBLE) AS longitude,
    doc ->> '$.AddressInfo.RelatedURL' AS related_url
FROM station_docs
