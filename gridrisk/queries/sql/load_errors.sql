WITH widths(column_name, max_bytes) AS (
    VALUES
        ('country_iso_code', 10), ('postcode', 20), ('uuid', 100), ('town', 100),
        ('state_or_province', 100), ('current_type_description', 100), ('operator_name', 255),
        ('title', 255), ('address_line1', 255), ('address_line2', 255),
        ('connection_type_name', 255), ('level_description', 255), ('related_url', 500),
        ('condition', 100), ('condition_description', 255)
), cleaned AS (
    SELECT 'station_runs' AS table_name, * EXCLUDE (lat_round, lon_round) FROM station_runs
    UNION ALL BY NAME
    SELECT 'weather_runs' AS table_name, * FROM weather_runs
), texts AS (
    UNPIVOT cleaned
    ON country_iso_code, postcode, uuid, town, state_or_province, current_type_description,
        operator_name, title, address_line1, address_line2, connection_type_name,
        level_description, related_url, condition, condition_description
    INTO NAME column_name VALUE content
)
SELECT DISTINCT
    table_name, run_at, station_id, connection_id, lat_round, lon_round, column_name,
    CAST(strlen(content) AS INT) AS byte_length, max_bytes
FROM texts
JOIN widths USING (column_name)
WHERE strlen(content) > max_bytes
