WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), phrases AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM item_words)
    WHERE len(words) > 0
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS start
          FROM document_words, (SELECT DISTINCT size FROM phrases))
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
