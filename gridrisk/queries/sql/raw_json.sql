-- Each data line with its JSON value, which is null if the line is malformed.
SELECT *, CASE WHEN json_valid(readable) THEN json(readable) END AS doc
FROM (
    SELECT *, regexp_replace(raw_text, '":\s*NaN', '": null', 'g') AS readable
    FROM (
        SELECT 'station' AS source, * FROM station_lines
        UNION ALL
        SELECT 'weather' AS source, * FROM weather_lines
    )
    WHERE ends_with(file_key, '.json') AND regexp_matches(raw_text, '[^ \t\r\n]')
)
