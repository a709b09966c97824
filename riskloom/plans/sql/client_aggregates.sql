-- Volume, amount statistics and risk counts of each client id.
-- uses: flagged_transactions
SELECT client_id,
       count(*) AS total_transactions,
       coalesce(round_even(sum(cents)::DOUBLE, 0) / 100, 0) AS total_amount,
       round_even(sum(cents)::DOUBLE / count(cents), 0) / 100 AS avg_amount,
       round_even(max(cents)::DOUBLE, 0) / 100 AS max_amount,
       round_even(min(cents)::DOUBLE, 0) / 100 AS min_amount,
       round_even(stddev_samp(cents), 0) / 100 AS amount_std,
       count(*) FILTER (is_abroad) AS cross_border_count,
       count(*) FILTER (is_abroad AND to_high_risk) AS high_risk_cross_border_count,
       count(*) FILTER (status = 'Failed') AS failed_transaction_count
FROM (SELECT *, (transaction_amount * 100)::DECIMAL(18, 2) AS cents FROM flagged_transactions)
WHERE client_id IS NOT NULL
GROUP BY client_id
