SELECT DISTINCT ON (lat_round, lon_round) *
FROM (SELECT * REPLACE (lat_round + 0 AS lat_round, lon_round + 0 AS lon_round) FROM zone_weather)
ORDER BY ingested_at DESC NULLS LAST, processed_at DESC
