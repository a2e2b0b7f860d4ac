"""Reference implementations in DuckDB SQL for validating the results of some text queries."""

EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (copies ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
lines AS (
    SELECT *, count(*) FILTER (bare != '') OVER (PARTITION BY doc_id ORDER BY place) AS number
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM split)
),
runs AS (
    SELECT doc_id, number, unnest([ahead[1:n] FOR n IN range(1, len(ahead) + 1)]) AS run
    FROM (
        SELECT doc_id, number, list(bare) OVER (
            PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
        ) AS ahead
        FROM lines WHERE bare != ''
    )
),
repeats AS (
    SELECT * FROM runs
    WHERE len(run) = 3
       OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, number + len(run))) AS number, true AS goes
    FROM repeats
),
rewritten AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
           max(number) AS n_lines, count(DISTINCT number) FILTER (goes) AS n_removed
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
"""
