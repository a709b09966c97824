-- Days on which a client is far busier than its recent rate.
-- uses: typed_transactions
WITH daily AS (
    SELECT client_id, transaction_date, count(DISTINCT transaction_id) AS day_count
    FROM typed_transactions
    WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.client_id, d.transaction_date, d.day_count,
       coalesce(sum(e.day_count) FILTER (d.transaction_date - e.transaction_date <= 90), 0)::BIGINT AS prior_count,
       prior_count / 90 AS daily_rate,
       min(d.transaction_date - e.transaction_date)::INT AS quiet_days
FROM daily d LEFT JOIN daily e ON e.client_id = d.client_id AND e.transaction_date < d.transaction_date
WHERE d.day_count >= 4
GROUP BY d.client_id, d.transaction_date, d.day_count
HAVING d.day_count > daily_rate + 4 * sqrt(daily_rate)
