-- Completed, dated, positive transactions of a client, each once.
-- uses: typed_transactions
SELECT DISTINCT *
FROM typed_transactions
WHERE status = 'Completed' AND client_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0
