-- For each document, how many of its words lie in benchmark passages, and of which items.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
test_windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS gram
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS gram
    FROM texts, (SELECT DISTINCT size FROM test_windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM windows JOIN test_windows USING (size, gram)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
