-- The audit sample of unflagged transactions.
-- uses: scored_transactions
WITH population AS (
    SELECT DISTINCT transaction_id, client_id, transaction_amount,
           date_trunc('month', posted_at)::DATE AS posted_month,
           CASE WHEN transaction_amount IS NULL THEN 'unreadable' WHEN transaction_amount >= 9000 THEN 'near'
                ELSE 'low' END AS amount_band
    FROM scored_transactions
    WHERE transaction_risk_score = 0
)
SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS sample_weight
FROM population
WINDOW stratum AS (PARTITION BY posted_month, amount_band)
QUALIFY row_number() OVER (stratum ORDER BY sha256('42:' || transaction_id)) <= 25
