-- The verdict on every case under the corrected policy, beside the usual one.
-- uses: case_decisions
WITH facts AS (
    SELECT case_id,
           CASE WHEN NOT isnan(ml_risk_score + risk_score_from_business_rules)
                THEN (ml_risk_score + least(100 * risk_score_from_business_rules / 4.35, 100)) / 2
           END AS combined_score,
           client_id IS NULL OR name || country || kyc_status || email IS NULL AS has_gaps,
           if(cross_border_to_high_risk > 0, 1, 0) + if(failed_tx_last_30_days > 3, 1, 0)
               + if(large_tx_last_7_days > 5, 1, 0) AS patterns
    FROM review_cases
)
SELECT case_id, combined_score,
       CASE WHEN usual.final_decision = 'REJECT' THEN 'REJECT'
            WHEN combined_score > 70 AND patterns >= 2 THEN 'ESCALATE'
            WHEN combined_score > 50 OR combined_score IS NULL OR has_gaps THEN 'REVIEW'
            ELSE 'APPROVE' END AS final_decision,
       usual.final_decision AS default_decision
FROM facts JOIN case_decisions usual USING (case_id)
