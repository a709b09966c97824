-- One row per dossier of a flagged client.
-- uses: client_rule_summary, tx_rule_summary
WITH alerts AS (
    SELECT client_id, count(*) AS alert_count,
           list(transaction_id ORDER BY transaction_risk_score DESC, transaction_amount DESC NULLS LAST,
                transaction_id) AS ids
    FROM (SELECT DISTINCT * FROM tx_rule_summary WHERE transaction_risk_score > 0)
    GROUP BY client_id
)
SELECT client_id, name, total_risk_score, triggered_rules,
       (SELECT count(DISTINCT document_id) FROM kyc_documents WHERE client_id = c.client_id) AS document_count,
       (SELECT count(*) FROM review_cases WHERE client_id = c.client_id) AS case_count,
       coalesce(alert_count, 0) AS alert_count,
       coalesce(array_to_string(ids[1:10], ','), '') AS top_alert_ids
FROM client_rule_summary c LEFT JOIN alerts USING (client_id)
WHERE total_risk_score > 0
