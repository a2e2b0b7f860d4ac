-- uses: typed_weather
SELECT * FROM typed_weather WHERE lat_round IS NOT NULL AND lon_round IS NOT NULL
