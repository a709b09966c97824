-- The words and the sorted key of every listed name and alias that has words.
SELECT * EXCLUDE (aliases), name = full_name AS is_full_name,
       regexp_extract_all(lower(strip_accents(name)), '[\p{L}\p{N}]+') AS words,
       array_to_string(list_sort(words), ' ') AS name_key
FROM (SELECT *, unnest(list_prepend(full_name, aliases)) AS name FROM sanctions_entries)
WHERE len(words) > 0
