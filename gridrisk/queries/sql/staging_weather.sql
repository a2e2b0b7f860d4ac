SELECT * FROM zone_weather
