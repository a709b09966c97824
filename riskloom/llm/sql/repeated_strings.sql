-- Texts are written in hexadecimal, where each byte takes two characters.
WITH encoded AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(generate_series(1, n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM encoded
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 200 THEN md5_number(string_agg(byte, '') OVER ahead) END AS string
    FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 199 FOLLOWING)
), repeats AS (
    SELECT *, string IS NOT NULL AND count(*) OVER (PARTITION BY string) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM repeats
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM encoded LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
