-- The sorted key of every client's name.
-- uses: typed_clients
SELECT client_id, date_of_birth,
       array_to_string(list_sort(regexp_extract_all(lower(strip_accents(name)), '[\p{L}\p{N}]+')), ' ') AS name_key
FROM typed_clients
