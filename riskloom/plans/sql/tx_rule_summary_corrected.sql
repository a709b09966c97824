-- Each transaction row's score under all five stock rules, beside the usual one.
-- uses: scored_transactions
SELECT transaction_id, client_id,
       s.transaction_risk_score + 0.9 * from_high_risk::INT + 0.9 * is_large_withdrawal::INT
           AS transaction_risk_score,
       coalesce(nullif(concat_ws(', ',
           CASE WHEN is_large THEN 'High Transaction Amount(0.8)' END,
           CASE WHEN from_high_risk THEN 'High-Risk Country (Origin)(0.9)' END,
           CASE WHEN to_high_risk THEN 'High-Risk Country (Destination)(0.9)' END,
           CASE WHEN to_high_risk AND is_abroad THEN 'Cross-Border to High-Risk Country(0.9)' END,
           CASE WHEN is_large_withdrawal THEN 'Very large transaction by withdrawal(0.9)' END
       ), ''), 'None') AS triggered_rules,
       s.transaction_risk_score AS default_score
FROM scored_transactions s
