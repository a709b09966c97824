-- The stretches of time in which a client has the same status and country.
-- uses: typed_updates
WITH moments AS (
    SELECT client_id, NULL::TIMESTAMP AS valid_from, [kyc_status, country] AS state FROM kyc_clients
    UNION ALL
    SELECT client_id, changed_at, CASE WHEN operation <> 'delete' THEN [kyc_status, country] END
    FROM typed_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY client_id, changed_at)
), turns AS (
    SELECT *
    FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id ORDER BY valid_from NULLS FIRST)
)
SELECT client_id, (count(state) OVER timeline)::INT AS version, state[1] AS kyc_status, state[2] AS country,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY client_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
