-- One alert per transaction that breaks a stock rule.
-- uses: scored_transactions, latest_documents
SELECT DISTINCT transaction_id, client_id, transaction_amount, kyc_status,
       verification_status AS doc_verification_status, risk_level AS destination_risk_level,
       transaction_risk_score, triggered_rules
FROM scored_transactions
LEFT JOIN kyc_clients USING (client_id)
LEFT JOIN latest_documents USING (client_id)
LEFT JOIN country_ratings r ON r.country = destination_country
WHERE transaction_risk_score > 0
