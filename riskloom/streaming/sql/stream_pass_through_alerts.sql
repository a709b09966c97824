-- Outflows that take away almost all of a large deposit within 48 hours.
-- uses: typed_transactions
WITH completed AS (
    SELECT DISTINCT *, transaction_amount::DECIMAL(30, 6) AS exact FROM typed_transactions WHERE status = 'Completed'
)
SELECT o.transaction_id AS outflow_id, client_id, o.transaction_amount AS outflow_amount,
       o.posted_at AS outflow_posted_at, i.transaction_id AS inflow_id, i.transaction_amount AS inflow_amount
FROM completed o JOIN completed i USING (client_id)
WHERE o.transaction_type IN ('Withdrawal', 'Transfer') AND i.transaction_type = 'Deposit' AND i.exact > 10000
  AND o.posted_at > i.posted_at AND o.posted_at <= i.posted_at + INTERVAL 48 HOURS
  AND o.exact BETWEEN 0.9 * i.exact AND i.exact
QUALIFY row_number() OVER (PARTITION BY o.transaction_id ORDER BY i.posted_at DESC, i.transaction_id DESC) = 1
