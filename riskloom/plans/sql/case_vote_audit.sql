-- Every vote on every case.
WITH facts AS (
    SELECT case_id,
           ml_risk_score + risk_score_from_business_rules AS total,
           CASE WHEN NOT isnan(total) THEN total / 2 END AS mean,
           list_filter([
               CASE WHEN client_id IS NULL THEN 'client_id' END, CASE WHEN name IS NULL THEN 'name' END,
               CASE WHEN country IS NULL THEN 'country' END, CASE WHEN kyc_status IS NULL THEN 'kyc_status' END,
               CASE WHEN email IS NULL THEN 'email' END
           ], lambda field: field IS NOT NULL) AS gaps,
           concat_ws('; ',
               CASE WHEN risk_level = 'High' THEN 'Client from restricted country: ' || country END,
               CASE WHEN kyc_status IS DISTINCT FROM 'Verified'
                    THEN 'KYC status not verified: ' || coalesce(kyc_status, 'nan') END
           ) AS breaches,
           list_filter([
               CASE WHEN cross_border_to_high_risk > 0
                    THEN 'Cross-border transactions to high-risk countries detected' END,
               CASE WHEN failed_tx_last_30_days > 3
                    THEN 'Multiple failed transactions: ' || failed_tx_last_30_days END,
               CASE WHEN large_tx_last_7_days > 5
                    THEN 'Unusual pattern: ' || large_tx_last_7_days || ' large transactions in 7 days' END
           ], lambda pattern: pattern IS NOT NULL) AS patterns
    FROM review_cases LEFT JOIN country_ratings USING (country)
)
SELECT case_id, 1 AS vote_no, 'validator_1' AS agent, if(len(gaps) > 0, 'REVIEW', 'APPROVE') AS decision,
       (1 - 0.2 * len(gaps))::DOUBLE AS confidence,
       if(len(gaps) > 0, 'Missing or null: ' || array_to_string(gaps, '; Missing or null: '),
          'All required fields present') AS reasoning
FROM facts
UNION ALL
SELECT case_id, 2, 'analyzer_1',
       CASE WHEN mean > 70 THEN 'ESCALATE' WHEN mean > 50 THEN 'REVIEW' ELSE 'APPROVE' END,
       CASE WHEN mean > 70 THEN 0.95 WHEN mean > 50 THEN 0.8 ELSE 0.85 END,
       'Combined risk score: ' || coalesce(printf('%.2f', mean), 'nan')
FROM facts
UNION ALL
SELECT case_id, 3, 'compliance_1', if(breaches = '', 'APPROVE', 'REJECT'), 0.9,
       if(breaches = '', 'Compliant', breaches)
FROM facts
UNION ALL
SELECT case_id, 4, 'investigator_1', ['APPROVE', 'REVIEW', 'ESCALATE', 'ESCALATE'][len(patterns) + 1], 0.75,
       if(len(patterns) > 0, array_to_string(patterns, '; '), 'No suspicious patterns')
FROM facts
WHERE mean > 50 OR breaches <> ''
