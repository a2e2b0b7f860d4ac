-- uses: daily_run, changed_records, stored_watermarks
WITH next_records AS (
    SELECT * FROM station_feed_next
    WHERE station.AddressInfo.Country.ISOCode = 'US' AND CASE
        WHEN EXISTS (FROM changed_records) THEN modified_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
        ELSE NOT EXISTS (
            FROM stored_watermarks
            WHERE state_key = 'state/ev_stations_last_ingestion.json' AND mark IS NOT NULL
                AND (modified_at > date_trunc('second', mark)) IS NOT TRUE
        )
    END
), first_stations AS (
    SELECT * EXCLUDE (is_new) FROM refreshed_stations
), next_stations AS (
    WITH changed_records AS (FROM next_records), flat_rows AS (FROM first_stations)
    SELECT * FROM ({{refreshed_stations}})
), zones AS (
    SELECT lat_round, lon_round, min(day) AS first_day
    FROM (
        SELECT lat_round, lon_round, 1 AS day FROM first_stations
        UNION ALL
        SELECT lat_round, lon_round, 2 FROM next_stations
    )
    WHERE lat_round IS NOT NULL AND lon_round IS NOT NULL
    GROUP BY ALL
), next_readings AS (
    WITH weather_feed AS (FROM weather_feed_next), refreshed_stations AS (FROM zones)
    SELECT * REPLACE (ingested_at + INTERVAL 1 DAY AS ingested_at) FROM ({{new_readings}})
), first_weather AS (
    SELECT * EXCLUDE (is_new) FROM refreshed_weather
), next_weather AS (
    WITH new_readings AS (FROM next_readings), silver_weather AS (FROM first_weather)
    SELECT * FROM ({{refreshed_weather}})
), next_run AS (
    WITH refreshed_stations AS (FROM next_stations), refreshed_weather AS (FROM next_weather)
    SELECT * REPLACE (scored_at + INTERVAL 1 DAY AS scored_at) FROM ({{daily_run}})
)
SELECT
    *,
    (SELECT count(*) FROM changed_records) AS landed_records,
    (SELECT count(*) FROM zones WHERE first_day = 1) AS requested_zones
FROM daily_run
UNION ALL
SELECT *, (SELECT count(*) FROM next_records), (SELECT count(*) FROM zones) FROM next_run
