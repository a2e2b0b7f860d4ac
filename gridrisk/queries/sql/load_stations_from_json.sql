-- uses: load_stations
SELECT * REPLACE (
    date_trunc('second', date_created) AS date_created,
    date_trunc('second', date_last_verified) AS date_last_verified,
    date_trunc('second', date_last_status_update) AS date_last_status_update,
    date_trunc('second', valid_from) AS valid_from,
    date_trunc('second', valid_to) AS valid_to
)
FROM load_stations
