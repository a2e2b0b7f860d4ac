-- uses: flat_rows
SELECT line_id, element_no, * EXCLUDE (line_id, element_no, landed_at) FROM flat_rows
