-- The scoring rules, applied to the relation "unscored" of the query that embeds this text.
SELECT
    *,
    md5(printf('%.1f,%.1f', lat_round + 0, lon_round + 0)) AS weather_zone_id,
    if(condition IN ('Thunderstorm', 'Snow'), 40, if(condition = 'Rain', 20, 10))
        AS weather_score,
    if(temperature_f NOT BETWEEN 20 AND 95, 20, 0) AS temp_score,
    if(wind_speed > 20, 20, 0) AS wind_score,
    if(power_kw > 50, 10, 0) AS power_score,
    least(100, weather_score + temp_score + wind_score + power_score) AS risk_score,
    if(risk_score >= 60, 'High', if(risk_score >= 30, 'Medium', 'Low')) AS risk_band,
    CAST(
        if(is_operational, 0, round(CAST(coalesce(power_kw, 0) AS DECIMAL(24, 9)) * 0.35, 2))
        AS DOUBLE
    ) AS est_revenue_at_risk
FROM unscored
