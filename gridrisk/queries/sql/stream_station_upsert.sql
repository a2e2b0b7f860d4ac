-- uses: flat_rows
SELECT * EXCLUDE (line_id, element_no, landed_at), line_id
FROM flat_rows
QUALIFY row_number() OVER (
    PARTITION BY station_id, connection_id
    ORDER BY date_last_status_update DESC NULLS LAST, line_id DESC, element_no
) = 1
