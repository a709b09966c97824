-- One profile per client.
-- uses: typed_clients, client_aggregates, latest_documents
WITH recent AS (
    SELECT client_id,
           count(*) FILTER (days_old <= 7) AS last_7,
           count(*) FILTER (days_old <= 30) AS last_30,
           count(*) FILTER (days_old <= 7 AND is_large) AS large_7
    FROM flagged_transactions
    GROUP BY client_id
)
SELECT c.*,
       coalesce(total_transactions, 0) AS total_transactions,
       coalesce(total_amount, 0) AS total_amount,
       coalesce(avg_amount, 0) AS avg_amount,
       coalesce(max_amount, 0) AS max_amount,
       coalesce(min_amount, 0) AS min_amount,
       coalesce(amount_std, 0) AS amount_std,
       coalesce(cross_border_count, 0) AS cross_border_count,
       coalesce(high_risk_cross_border_count, 0) AS high_risk_cross_border_count,
       coalesce(failed_transaction_count, 0) AS failed_transaction_count,
       r.country AS country_orig,
       r.risk_level AS client_country_risk_level,
       r.aml_compliance_score AS client_country_aml_score,
       verification_status AS doc_verification_status,
       coalesce(last_7, 0) AS tx_last_7,
       coalesce(last_30, 0) AS tx_last_30,
       coalesce(large_7, 0) AS large_tx_last_7_days
FROM typed_clients c
LEFT JOIN client_aggregates USING (client_id)
LEFT JOIN recent USING (client_id)
LEFT JOIN latest_documents USING (client_id)
LEFT JOIN country_ratings r ON r.country = c.country
