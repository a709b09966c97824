-- Each country's twenty riskiest clients that were not referred lately.
-- uses: client_rule_summary
SELECT c.country,
       (row_number() OVER (
           PARTITION BY c.country ORDER BY round(total_risk_score, 2) DESC, total_amount DESC, client_id
       ))::INT AS queue_position,
       client_id, total_risk_score, triggered_rules, total_amount
FROM enriched_clients c
JOIN client_rule_summary USING (client_id)
ANTI JOIN (FROM review_cases WHERE opened_at >= DATE '2025-04-01') USING (client_id)
WHERE total_risk_score > 0
QUALIFY queue_position <= 20
