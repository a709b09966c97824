WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM vocabulary
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), gaps AS (
    SELECT lang, own.source, peer.source AS item, (own.p - peer.p) * (own.p - peer.p) // (own.p + peer.p) AS gap
    FROM shares own JOIN shares peer USING (lang, term)
    UNION ALL
    SELECT lang, own.source, peer.source, 0 FROM sources own JOIN sources peer USING (lang)
), entries AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap)::BIGINT AS "value" FROM gaps WHERE source <> item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY "value" DESC, item))::INT AS rank
FROM entries
QUALIFY part = 'pair' OR rank <= 10
