-- Each month's population stability index of the transaction features.
-- uses: flagged_transactions
WITH observed AS (
    SELECT DISTINCT transaction_id, date_trunc('month', posted_at)::DATE AS posted_month,
           8 * is_large::INT + 4 * to_high_risk::INT + 2 * (to_high_risk AND is_abroad)::INT
               + is_large_withdrawal::INT AS pattern
    FROM flagged_transactions
), shares AS (
    SELECT posted_month, slot, count(*) AS transaction_count, avg((pattern > 0)::INT) AS flagged_share,
           (count(*) FILTER (pattern = slot) + 0.5) / (count(*) + 8) AS p,
           (SELECT (count(*) FILTER (b.pattern = slot) + 0.5) / (count(*) + 8)
            FROM observed b WHERE b.posted_month < DATE '2025-01-01') AS q
    FROM observed, range(16) AS r (slot)
    GROUP BY posted_month, slot
)
SELECT posted_month, transaction_count, flagged_share, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
