-- Clients whose name key equals one on the list in force.
-- uses: listed_names, client_name_keys
SELECT client_id, entry_id, if(bool_or(is_full_name), 'name', 'alias') AS matched_on,
       c.date_of_birth = l.date_of_birth AS birth_date_match
FROM client_name_keys c JOIN listed_names l USING (name_key)
WHERE listed_on <= DATE '2025-06-30' AND coalesce(delisted_on > DATE '2025-06-30', true)
GROUP BY ALL
