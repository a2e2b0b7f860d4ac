-- uses: dim_weather
SELECT weather_zone_id, lat_round, lon_round, condition, temperature_f, wind_speed, humidity
FROM dim_weather
ORDER BY lat_round, lon_round
