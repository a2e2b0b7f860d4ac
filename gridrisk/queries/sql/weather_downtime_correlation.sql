-- uses: fact_station_status
SELECT
    factor,
    count(amount) AS observations,
    avg(amount) FILTER (offline = 1) AS mean_offline,
    avg(amount) FILTER (offline = 0) AS mean_working,
    nullif(corr(amount, offline), 'NaN') AS correlation
FROM (
    VALUES ('temperature_f'), ('wind_speed'), ('humidity'), ('weather_score'), ('risk_score')
) factors(factor)
LEFT JOIN (
    UNPIVOT (SELECT *, if(is_operational, 0, 1) AS offline FROM fact_station_status)
    ON temperature_f, wind_speed, humidity, weather_score, risk_score
    INTO NAME factor VALUE amount
) USING (factor)
GROUP BY factor
