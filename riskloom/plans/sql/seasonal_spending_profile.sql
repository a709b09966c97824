-- Each client's spending per month of the year against the bank's.
-- uses: settled_transactions
SELECT *,
       month_amount / sum(month_amount) OVER (PARTITION BY client_id) AS client_share,
       sum(month_amount) OVER (PARTITION BY month_of_year) / sum(month_amount) OVER () AS bank_share,
       client_share / bank_share AS seasonal_index
FROM (
    SELECT client_id, month(transaction_date)::INT AS month_of_year, sum(transaction_amount) AS month_amount
    FROM settled_transactions
    WHERE transaction_type IN ('Withdrawal', 'Transfer', 'Investment')
    GROUP BY ALL
)
