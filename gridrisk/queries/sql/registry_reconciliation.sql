-- uses: silver_stations_merge, changed_records
WITH listed AS (
    WITH station_docs AS (
        SELECT feed_pos AS line_id, modified_at AS landed_at, to_json(station) AS doc
        FROM station_feed WHERE station.ID IS NOT NULL
    ), typed_records AS ({{typed_records}}), flat_rows AS ({{flat_rows}})
    SELECT * FROM ({{stream_station_upsert}})
), ours AS (
    SELECT *, to_json(stored) AS doc FROM silver_stations_merge AS stored WHERE station_id IS NOT NULL
), theirs AS (
    SELECT *, to_json(listed) AS doc FROM listed
)
SELECT
    coalesce(ours.station_id, theirs.station_id) AS station_id,
    coalesce(ours.connection_id, theirs.connection_id) AS connection_id,
    if(ours.doc IS NULL, 'not_stored', if(theirs.doc IS NULL, 'not_listed', 'differs')) AS finding,
    if(finding = 'differs', list_sort([
        name FOR name IN json_keys(theirs.doc)
        IF name != 'line_id'
            AND regexp_replace((ours.doc -> name)::VARCHAR, '^-0\.0$', '0.0')
            IS DISTINCT FROM regexp_replace((theirs.doc -> name)::VARCHAR, '^-0\.0$', '0.0')
    ]), []) AS changed_columns,
    ours.date_last_status_update AS stored_update,
    theirs.date_last_status_update AS listed_update,
    coalesce(line_id IN (SELECT feed_pos FROM changed_records), false) AS pending
FROM ours
FULL JOIN theirs
    ON ours.station_id = theirs.station_id
    AND ours.connection_id IS NOT DISTINCT FROM theirs.connection_id
WHERE finding != 'differs' OR len(changed_columns) > 0
