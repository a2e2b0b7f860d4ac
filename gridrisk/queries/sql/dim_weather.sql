-- uses: repair_weather
SELECT md5(printf('%.1f,%.1f', lat_round, lon_round)) AS weather_zone_id, * FROM repair_weather
