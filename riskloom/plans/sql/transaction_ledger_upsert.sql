-- The ledger after the branches' corrections.
-- uses: typed_transactions, ingest_transaction_files
WITH ledger AS (
    SELECT DISTINCT * EXCLUDE (counterparty_id, payment_reference, posted_at) FROM typed_transactions
), winners AS (
    SELECT * EXCLUDE (line_id, file_name, reject_reason), line_id
    FROM ingest_transaction_files
    WHERE reject_reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
), alike AS (
    SELECT * EXCLUDE (line_id) FROM winners INTERSECT SELECT * FROM ledger
)
SELECT *,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM alike) THEN 'unchanged'
            WHEN transaction_id IN (SELECT transaction_id FROM ledger) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'unchanged' FROM ledger ANTI JOIN winners USING (transaction_id)
