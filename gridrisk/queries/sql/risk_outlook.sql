-- uses: repair_stations
WITH latest AS (
    SELECT * FROM weather_forecasts
    WHERE issued_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY lat_round + 0, lon_round + 0, forecast_date ORDER BY issued_at DESC
    ) = 1
), unscored AS (
    SELECT * REPLACE (false AS is_operational)
    FROM (
        SELECT *, DATE '2026-03-01' + CAST(unnest(range(1, 8)) AS INT) AS forecast_date
        FROM repair_stations
        WHERE NOT data_quality_error AND is_current AND station_id IS NOT NULL
    )
    LEFT JOIN latest USING (lat_round, lon_round, forecast_date)
)
SELECT
    station_id,
    forecast_date,
    count(*) AS connections,
    count(*) FILTER (issued_at IS NULL) AS without_forecast,
    count(*) FILTER (risk_band = 'High') AS high_connections,
    max(risk_score) AS risk_score,
    arg_max(risk_band, risk_score) AS risk_band,
    round(sum(if(risk_band = 'High', est_revenue_at_risk, 0)), 2) AS revenue_exposed
FROM ({{scores}})
GROUP BY station_id, forecast_date
