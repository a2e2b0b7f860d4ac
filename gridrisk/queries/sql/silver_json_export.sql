SELECT
    prefix || strftime(run_at, '/%Y/%m/%d') AS folder,
    count(*) AS line_count,
    CAST(sum(len(members) - list_count(members)) AS BIGINT) AS null_members,
    strftime(max(cleaned_at), '%Y-%m-%dT%H:%M:%SZ') AS latest_cleaned
FROM (
    SELECT
        'ev' AS prefix,
        CAST(run_at AS TIMESTAMPTZ) AS run_at,
        CAST(valid_from AS TIMESTAMPTZ) AS cleaned_at,
        list_value(*COLUMNS(*)) AS members
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM station_runs)
    UNION ALL
    SELECT
        'weather',
        CAST(run_at AS TIMESTAMPTZ),
        CAST(processed_at AS TIMESTAMPTZ),
        list_value(*COLUMNS(*))
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM weather_runs)
)
GROUP BY folder
