-- uses: readings
WITH came AS (
    SELECT *, CAST(ingested_at AS DATE) AS forecast_date, condition IN ('Thunderstorm', 'Snow') AS storm
    FROM readings
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lat_round, lon_round, forecast_date ORDER BY ingested_at DESC, line_id DESC
    ) = 1
), said AS (
    SELECT
        *,
        CAST(forecast_date - CAST(issued_at AS DATE) AS INT) AS lead_days,
        condition IN ('Thunderstorm', 'Snow') AS storm
    FROM weather_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY lat_round + 0, lon_round + 0, forecast_date, lead_days ORDER BY issued_at DESC
    ) = 1
)
SELECT
    lead_days,
    count(*) AS pairs,
    avg(said.temperature_f - came.temperature_f) AS temp_bias_f,
    avg(abs(said.temperature_f - came.temperature_f)) AS temp_error_f,
    avg(abs(said.wind_speed - came.wind_speed)) AS wind_error,
    count(*) FILTER (said.storm AND came.storm) AS hits,
    count(*) FILTER (came.storm AND NOT said.storm) AS misses,
    count(*) FILTER (said.storm AND NOT came.storm) AS false_alarms
FROM said
JOIN came USING (lat_round, lon_round, forecast_date)
GROUP BY lead_days
