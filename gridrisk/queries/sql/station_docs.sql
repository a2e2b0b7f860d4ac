-- uses: raw_json
SELECT line_id, landed_at, doc FROM raw_json WHERE source = 'station' AND json_type(doc) = 'OBJECT'
