-- The client master after all updates.
-- uses: typed_clients, typed_updates
SELECT * EXCLUDE (update_id, operation, changed_at), update_id AS last_update_id
FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND operation <> 'delete'
UNION ALL
SELECT *, NULL FROM typed_clients ANTI JOIN typed_updates USING (client_id)
