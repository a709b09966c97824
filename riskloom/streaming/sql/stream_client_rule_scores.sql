-- The counts and rule score of every client with transactions.
-- uses: client_rule_summary
SELECT client_id, total_transactions, cross_border_count, high_risk_cross_border_count, failed_transaction_count,
       large_tx_last_7_days, total_risk_score, triggered_rules
FROM enriched_clients JOIN client_rule_summary USING (client_id)
WHERE total_transactions > 0
