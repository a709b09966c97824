-- Each pattern of the four transaction features with its frequency and z-scores.
-- uses: flagged_transactions
WITH features AS (
    SELECT is_large::INT AS a, to_high_risk::INT AS b, (to_high_risk AND is_abroad)::INT AS c,
           is_large_withdrawal::INT AS d
    FROM flagged_transactions
)
SELECT DISTINCT a AS large_tx_flag, b AS dest_high_risk, c AS cross_border_to_high_risk,
       d AS very_large_withdrawal_flag, count(*) OVER (PARTITION BY a, b, c, d) AS row_count,
       coalesce((a - avg(a) OVER ()) / nullif(stddev_pop(a) OVER (), 0), 0) AS z_large,
       coalesce((b - avg(b) OVER ()) / nullif(stddev_pop(b) OVER (), 0), 0) AS z_dest,
       coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0) AS z_cross_border,
       coalesce((d - avg(d) OVER ()) / nullif(stddev_pop(d) OVER (), 0), 0) AS z_withdrawal
FROM features
