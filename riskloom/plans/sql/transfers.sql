-- Settled transfers between two different clients.
-- uses: settled_transactions
SELECT transaction_id, client_id AS sender, counterparty_id AS receiver,
       transaction_date AS sent_on, transaction_amount AS amount
FROM settled_transactions
WHERE transaction_type = 'Transfer' AND client_id <> counterparty_id
