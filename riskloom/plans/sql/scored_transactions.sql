-- Flagged transactions with their score under the stock rules in force.
-- uses: flagged_transactions
SELECT *,
       (0.8 * is_large::INT + 0.9 * to_high_risk::INT + 0.9 * (to_high_risk AND is_abroad)::INT)::DOUBLE
           AS transaction_risk_score,
       coalesce(nullif(concat_ws(', ',
           CASE WHEN is_large THEN 'High Transaction Amount(0.8)' END,
           CASE WHEN to_high_risk THEN 'High-Risk Country (Destination)(0.9)' END,
           CASE WHEN to_high_risk AND is_abroad THEN 'Cross-Border to High-Risk Country(0.9)' END
       ), ''), 'None') AS triggered_rules
FROM flagged_transactions
