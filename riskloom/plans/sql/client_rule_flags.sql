-- Each client's exposure flags.
-- uses: enriched_clients
SELECT client_id,
       (client_country_risk_level IS NOT DISTINCT FROM 'High')::INT AS tx_from_high_risk_origin,
       (high_risk_cross_border_count > 0)::INT AS tx_to_high_risk_dest,
       failed_transaction_count AS failed_tx_last_30_days
FROM enriched_clients
