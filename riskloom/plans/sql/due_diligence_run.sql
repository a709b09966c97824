-- Each client's findings from all checks, and the level of diligence that follows.
-- uses: sanctions_screening, sanctions_fuzzy_screening, payment_reference_screening, bureau_enrichment, kyc_status_from_documents, transfers
WITH listed_clients AS (
    SELECT client_id FROM sanctions_screening WHERE birth_date_match IS NOT FALSE
), dealings AS (
    SELECT * FROM (SELECT sender AS own, receiver AS partner, amount FROM transfers
                   UNION ALL SELECT receiver, sender, amount FROM transfers)
    WHERE partner IN (FROM listed_clients)
), figures AS (
    SELECT c.client_id, c.client_id IN (FROM listed_clients) AS listed,
           (SELECT count(*) FROM sanctions_fuzzy_screening WHERE client_id = c.client_id) AS name_hits,
           (SELECT count(DISTINCT transaction_id) FROM payment_reference_screening WHERE client_id = c.client_id)
               AS payment_hits,
           (SELECT count(DISTINCT partner) FROM dealings WHERE own = c.client_id) AS listed_partners,
           (SELECT coalesce(sum(amount), 0) FROM dealings WHERE own = c.client_id) AS listed_amount,
           credit_score, fraud_report_count, derived_status
    FROM bureau_enrichment c JOIN kyc_status_from_documents USING (client_id)
)
SELECT *, CASE WHEN listed THEN 'blocked'
               WHEN greatest(name_hits, payment_hits, listed_partners, fraud_report_count) > 0 THEN 'enhanced'
               WHEN derived_status IS DISTINCT FROM 'Verified' THEN 'incomplete'
               ELSE 'standard' END AS diligence_level
FROM figures
