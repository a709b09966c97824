-- Each client's rule score at twelve month ends, from what was known at each.
-- uses: typed_clients, typed_documents, flagged_transactions, stock_client_rules
WITH snapshots AS (
    SELECT client_id, kyc_status, last_day(DATE '2024-07-01' + to_months(months::INT)) AS as_of
    FROM typed_clients, range(12) AS m (months)
    WHERE coalesce(registration_date <= as_of, true)
), papers AS (
    SELECT client_id, as_of, first(verification_status ORDER BY upload_date DESC, document_id DESC) AS checked
    FROM snapshots JOIN typed_documents USING (client_id)
    WHERE upload_date <= as_of
    GROUP BY ALL
), outcomes AS (
    SELECT s.client_id, as_of,
           [kyc_status IS DISTINCT FROM 'Verified', count(*) FILTER (status = 'Failed') > 3,
            count(*) FILTER (is_large AND as_of - transaction_date <= 7) > 5, checked = 'Failed',
            count(*) FILTER (is_abroad) > 5, count(*) FILTER (is_abroad AND to_high_risk) > 2] AS fires
    FROM snapshots s
    LEFT JOIN papers USING (client_id, as_of)
    LEFT JOIN flagged_transactions t ON t.client_id = s.client_id AND posted_at::DATE <= as_of
    GROUP BY s.client_id, as_of, kyc_status, checked
)
SELECT client_id, as_of, coalesce(sum(weight) FILTER (fires[rule_no]), 0) AS total_risk_score,
       coalesce(string_agg(explanation, ', ' ORDER BY rule_no) FILTER (fires[rule_no]), 'None') AS triggered_rules,
       round(total_risk_score - lag(total_risk_score) OVER (PARTITION BY client_id ORDER BY as_of), 2)
           AS score_change
FROM outcomes, stock_client_rules
GROUP BY client_id, as_of
