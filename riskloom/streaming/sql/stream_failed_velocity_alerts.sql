-- Failures that make more than three for their client within 720 hours.
WITH failures AS (
    SELECT DISTINCT transaction_id, client_id, posted_at FROM kyc_transactions WHERE status = 'Failed'
)
SELECT f.transaction_id, client_id, f.posted_at, count(*) AS failed_count, min(e.posted_at) AS first_failed_at
FROM failures f JOIN failures e USING (client_id)
WHERE (e.posted_at, e.transaction_id) <= (f.posted_at, f.transaction_id)
  AND e.posted_at >= f.posted_at - INTERVAL 720 HOURS
GROUP BY ALL
HAVING failed_count > 3
