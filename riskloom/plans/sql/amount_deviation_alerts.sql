-- Transactions far above the same client's previous 90 days.
-- uses: settled_transactions
SELECT transaction_id, client_id, transaction_date, transaction_amount,
       count(*) OVER earlier AS baseline_count,
       avg(transaction_amount) OVER earlier AS baseline_mean,
       stddev_samp(transaction_amount) OVER earlier AS baseline_std,
       (transaction_amount - baseline_mean) / baseline_std AS z_score
FROM settled_transactions
WINDOW earlier AS (
    PARTITION BY client_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_count >= 10 AND z_score > 3
    AND min(transaction_amount) OVER earlier < max(transaction_amount) OVER earlier
