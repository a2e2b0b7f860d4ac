-- A record lands in the first run that can see it.
WITH runs AS (
    SELECT TIMESTAMPTZ '2026-02-22 00:00:00+00' + to_hours(24 * day) AS run_at FROM range(10) t(day)
), landed AS (
    SELECT feed_pos, station.ID AS station_id, min(run_at) AS run_at
    FROM station_feed
    JOIN runs ON modified_at IS NULL OR modified_at <= run_at
    WHERE station.AddressInfo.Country.ISOCode = 'US'
    GROUP BY ALL
)
SELECT
    run_at,
    count(feed_pos) AS records,
    count(DISTINCT station_id) AS stations,
    max(CASE WHEN count(feed_pos) > 0 THEN run_at END) OVER (ORDER BY run_at) AS watermark
FROM runs
LEFT JOIN landed USING (run_at)
GROUP BY run_at
