-- One alert per client and sanctions entry that an update's name has hit.
-- uses: typed_updates, listed_names
SELECT client_id, entry_id, min(changed_at) AS first_hit_at, count(DISTINCT update_id) AS hit_count
FROM typed_updates u JOIN listed_names
  ON name_key = array_to_string(list_sort(regexp_extract_all(lower(strip_accents(u.name)), '[\p{L}\p{N}]+')), ' ')
WHERE operation <> 'delete' AND listed_on <= changed_at::DATE AND coalesce(delisted_on > changed_at::DATE, true)
GROUP BY ALL
