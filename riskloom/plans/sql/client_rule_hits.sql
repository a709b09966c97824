-- Whether each stock rule fires on each client.
-- uses: enriched_clients, stock_client_rules
SELECT client_id, r.*,
       [kyc_status IS DISTINCT FROM 'Verified', failed_transaction_count > 3, large_tx_last_7_days > 5,
        doc_verification_status IS NOT DISTINCT FROM 'Failed', cross_border_count > 5,
        high_risk_cross_border_count > 2][rule_no] AS fires
FROM enriched_clients, stock_client_rules r
