-- Transfers with their first return within a week.
-- uses: transfers
SELECT t.transaction_id, t.sender AS client_id, t.receiver AS counterparty_id, t.sent_on AS transaction_date,
       t.amount AS transaction_amount, r.transaction_id AS return_id, r.amount AS return_amount,
       (r.sent_on - t.sent_on)::INT AS days_to_return
FROM transfers t JOIN transfers r ON r.sender = t.receiver AND r.receiver = t.sender
WHERE (r.sent_on, r.transaction_id) > (t.sent_on, t.transaction_id) AND r.sent_on - t.sent_on <= 7
  AND r.amount::DECIMAL(30, 6) BETWEEN 0.9 * t.amount::DECIMAL(30, 6) AND t.amount::DECIMAL(30, 6)
QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY r.sent_on, r.transaction_id) = 1
