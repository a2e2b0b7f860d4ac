-- uses: flat_rows, readings
WITH days AS (
    SELECT DISTINCT CAST(landed_at AS DATE) AS as_of_date
    FROM station_lines
    WHERE ends_with(file_key, '.json')
), connections AS (
    SELECT DISTINCT ON (as_of_date, station_id, connection_id)
        as_of_date, lat_round, lon_round, is_operational, power_kw, data_quality_error
    FROM days
    JOIN flat_rows ON CAST(landed_at AS DATE) <= as_of_date
    ORDER BY date_last_status_update DESC NULLS LAST, line_id DESC, element_no
), zones AS (
    SELECT DISTINCT ON (as_of_date, lat_round, lon_round) *
    FROM days
    JOIN readings ON CAST(landed_at AS DATE) <= as_of_date
    ORDER BY ingested_at DESC NULLS LAST, line_id DESC
), unscored AS (
    SELECT *
    FROM connections
    LEFT JOIN zones USING (as_of_date, lat_round, lon_round)
    WHERE NOT data_quality_error
)
SELECT
    as_of_date,
    risk_band,
    count(*) AS connections,
    count(*) FILTER (is_operational IS NOT TRUE) AS offline_connections,
    CAST(sum(CAST(est_revenue_at_risk AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue_at_risk
FROM ({{scores}})
GROUP BY ALL
