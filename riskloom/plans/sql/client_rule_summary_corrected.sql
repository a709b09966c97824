-- Each client's score with time-limited counts, beside the usual one.
-- uses: client_rule_summary
WITH limited AS (
    SELECT client_id,
           count(*) FILTER (days_old BETWEEN 0 AND 30 AND status = 'Failed') AS failed_30,
           count(*) FILTER (days_old BETWEEN 0 AND 7 AND is_large) AS large_7,
           count(*) FILTER (days_old BETWEEN 0 AND 90 AND is_abroad) AS cross_border_90
    FROM kyc_clients LEFT JOIN flagged_transactions USING (client_id)
    GROUP BY client_id
), hits AS (
    SELECT l.*, r.*,
           [kyc_status IS DISTINCT FROM 'Verified', failed_30 > 3, large_7 > 5, doc_verification_status = 'Failed',
            cross_border_90 > 5, high_risk_cross_border_count > 2][rule_no] AS fires
    FROM limited l JOIN enriched_clients USING (client_id), stock_client_rules r
)
SELECT client_id, failed_30, large_7, cross_border_90,
       coalesce(sum(weight) FILTER (fires), 0) AS total_risk_score,
       coalesce(string_agg(explanation, ', ' ORDER BY rule_no) FILTER (fires), 'None') AS triggered_rules,
       usual.total_risk_score AS default_score
FROM hits JOIN client_rule_summary usual USING (client_id)
GROUP BY ALL
