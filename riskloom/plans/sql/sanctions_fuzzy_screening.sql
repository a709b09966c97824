-- Clients whose name key is within two edits of one on the list in force.
-- uses: listed_names, client_name_keys
WITH pairs AS (
    -- The distance function counts bytes, so each pair's own letters are first renamed to single bytes.
    SELECT client_id, entry_id, c.name_key AS client_key, l.name_key AS matched_key,
           array_to_string(list_distinct(regexp_extract_all(c.name_key || l.name_key, '[^ -~]')), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:;<=>?@[]^_{|}~' AS narrow
    FROM client_name_keys c JOIN listed_names l ON abs(length(c.name_key) - length(l.name_key)) <= 2
    WHERE listed_on <= DATE '2025-06-30' AND coalesce(delisted_on > DATE '2025-06-30', true)
)
SELECT client_id, entry_id,
       levenshtein(translate(client_key, wide, narrow), translate(matched_key, wide, narrow))::INT AS distance,
       matched_key
FROM pairs
WHERE distance = 0 OR (distance <= 2 AND least(length(client_key), length(matched_key)) >= 8)
QUALIFY row_number() OVER (PARTITION BY client_id, entry_id ORDER BY distance, matched_key) = 1
