-- uses: typed_records
SELECT
    CAST(landed_at AS DATE) AS landed_date,
    count(own) FILTER (mark IS NULL OR own > mark) AS fresh,
    count(*) FILTER (own = mark) AS repeated,
    count(*) FILTER (own < mark) AS late,
    count(*) FILTER (own IS NULL) AS undated,
    CAST(max(mark - own) FILTER (own < mark) AS BIGINT) AS max_late_seconds
FROM (
    SELECT landed_at, epoch(date_last_status_update) AS own, max(own) OVER (
        PARTITION BY station_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM typed_records
    WHERE station_id IS NOT NULL
)
GROUP BY landed_date
