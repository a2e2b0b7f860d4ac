WITH lines AS (
    SELECT
        *,
        CAST(landed_at AS DATE) AS landed_date,
        regexp_matches(raw_text, '[^ \t\r\n]')
            AND line_id = max(line_id) OVER (PARTITION BY source, landed_date, raw_text) AS is_kept
    FROM (
        SELECT 'station' AS source, * FROM station_lines
        UNION ALL
        SELECT 'weather' AS source, * FROM weather_lines
    )
    WHERE ends_with(file_key, '.json')
)
SELECT
    source,
    landed_date,
    count(DISTINCT file_key) AS files_in,
    count(*) AS lines_in,
    count(*) FILTER (is_kept) AS lines_out,
    CAST(sum(if(is_kept, strlen(raw_text), 0)) AS BIGINT) AS bytes_out
FROM lines
GROUP BY ALL
