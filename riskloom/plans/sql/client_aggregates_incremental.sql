-- The client aggregates with the number of monthly deliveries behind them.
-- uses: client_aggregates
SELECT *
FROM client_aggregates JOIN (
    SELECT client_id, count(DISTINCT date_trunc('month', posted_at)) AS delivery_count,
           max(posted_at) AS last_posted_at
    FROM kyc_transactions
    GROUP BY client_id
) USING (client_id)
