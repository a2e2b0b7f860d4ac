-- uses: raw_json, flat_rows, typed_weather, readings
SELECT
    source,
    line_id,
    file_key,
    CASE
        WHEN NOT json_valid(readable) THEN 'malformed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN source = 'station' THEN 'no_connection_object'
        WHEN line_id NOT IN (SELECT line_id FROM typed_weather) THEN 'bad_temperature'
        ELSE 'no_zone'
    END AS reason,
    raw_text
FROM raw_json
ANTI JOIN (
    SELECT 'station' AS source, line_id FROM flat_rows
    UNION ALL
    SELECT 'weather', line_id FROM readings
) USING (source, line_id)
