-- uses: raw_json
SELECT
    source,
    replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE
        WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type)
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT line_id) AS records,
    min(landed_at) AS first_seen,
    max(landed_at) AS last_seen
FROM (SELECT * FROM raw_json WHERE json_type(doc) = 'OBJECT'), LATERAL json_tree(doc) node
WHERE node.fullkey != '$'
GROUP BY 1, 2, 3
