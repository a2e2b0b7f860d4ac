-- uses: weather_docs
-- Every weather record whose temperature is a number or absent.
SELECT
    line_id,
    landed_at,
    try_cast(doc ->> '$._lat_round' AS DOUBLE) + 0 AS lat_round,
    try_cast(doc ->> '$._lon_round' AS DOUBLE) + 0 AS lon_round,
    round(try_cast(doc ->> '$.main.temp' AS DOUBLE), 2) AS temperature_c,
    round(try_cast(doc ->> '$.main.temp' AS DOUBLE) * 9 / 5 + 32, 2) AS temperature_f,
    doc ->> '$.weather[0].main' AS condition,
    doc ->> '$.weather[0].description' AS condition_description,
    try_cast(doc ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
    try_cast(doc ->> '$.main.humidity' AS DOUBLE) AS humidity,
    try_cast(doc ->> '$._ingested_at' AS TIMESTAMPTZ) AS ingested_at
FROM weather_docs
WHERE coalesce(json_type(doc, '$.main.temp'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
