-- Alerts and the clients that they reach at each amount threshold.
-- uses: typed_transactions
SELECT threshold::INT AS threshold, count(transaction_id) AS alert_count,
       coalesce(sum(transaction_amount), 0) AS alert_amount, count(DISTINCT client_id) AS client_count,
       count(DISTINCT client_id) FILTER (
           client_id IN (SELECT client_id FROM investigation_outcomes WHERE confirmed)
       ) AS confirmed_clients
FROM range(5000, 50001, 1000) AS r (threshold)
LEFT JOIN (SELECT DISTINCT * FROM typed_transactions) ON transaction_amount > threshold
GROUP BY threshold
