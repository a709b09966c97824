-- Each transaction row's score under the stock rules in force.
-- uses: scored_transactions
SELECT transaction_id, client_id, transaction_amount, origin_country, destination_country, transaction_date,
       transaction_risk_score, triggered_rules
FROM scored_transactions
