-- uses: zone_footprint
SELECT lat_round, lon_round FROM zone_footprint ORDER BY ALL
