-- Every transaction row with its client, ratings, latest document, day counts and flags.
-- uses: flagged_transactions, typed_clients, latest_documents
SELECT transaction_id, t.client_id, transaction_amount, transaction_date, transaction_type, status,
       origin_country, destination_country,
       c.name, c.country, c.age, c.kyc_status, c.customer_type, c.registration_date,
       o.risk_level AS origin_risk_level, o.aml_compliance_score AS origin_aml_score,
       d.risk_level AS destination_risk_level, d.aml_compliance_score AS destination_aml_score,
       document_type, verification_status AS doc_verification_status, upload_date AS doc_upload_date,
       days_old::INT AS days_since_transaction,
       (DATE '2025-06-30' - registration_date)::INT AS days_since_registration,
       is_abroad::INT AS is_cross_border,
       (is_abroad AND to_high_risk)::INT AS cross_border_to_high_risk
FROM flagged_transactions t
LEFT JOIN typed_clients c ON c.client_id = t.client_id
LEFT JOIN latest_documents p ON p.client_id = t.client_id
LEFT JOIN country_ratings o ON o.country = origin_country
LEFT JOIN country_ratings d ON d.country = destination_country
