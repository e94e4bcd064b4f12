WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
item_words AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(13, len(words)) AS size
    FROM benchmark
    WHERE len(words) > 0
),
item_windows AS (
    SELECT item, size, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM item_words)
),
document_windows AS (
    SELECT doc_id, size, start, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM document_words, (SELECT DISTINCT size FROM item_words)
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM document_windows JOIN item_windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
