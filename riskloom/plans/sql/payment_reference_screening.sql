-- Payments whose text holds a name that was listed on the day of posting.
-- uses: listed_names
WITH texts AS (
    SELECT DISTINCT transaction_id, client_id, posted_at::DATE AS posted_on,
           regexp_extract_all(lower(strip_accents(payment_reference)), '[\p{L}\p{N}]+') AS text
    FROM kyc_transactions
), positions AS (
    SELECT *, unnest(text) AS word, generate_subscripts(text, 1) AS word_no FROM texts
)
SELECT transaction_id, entry_id, client_id, min(word_no)::INT AS first_word
FROM positions JOIN listed_names ON word = words[1]
WHERE len(words) >= 2 AND text[word_no : word_no + len(words) - 1] = words
  AND listed_on <= posted_on AND coalesce(delisted_on > posted_on, true)
GROUP BY ALL
