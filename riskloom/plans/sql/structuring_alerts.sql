-- Weeks with three or more deposits just under the threshold.
-- uses: settled_transactions
SELECT DISTINCT client_id, transaction_date AS window_end, min(transaction_date) OVER week AS first_date,
       count(*) OVER week AS deposit_count, round(sum(transaction_amount) OVER week, 6) AS total_amount
FROM settled_transactions
WHERE transaction_type = 'Deposit' AND transaction_amount BETWEEN 9000 AND 10000
WINDOW week AS (PARTITION BY client_id ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING)
QUALIFY deposit_count >= 3
