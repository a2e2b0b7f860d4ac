SELECT
    state_key,
    CASE WHEN json_valid(raw_text)
        THEN try_cast(raw_text ->> '$.last_ingestion_utc' AS TIMESTAMPTZ)
    END AS mark
FROM ingest_state
