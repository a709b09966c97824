-- Each client's score under the stock rules, with its explanation.
-- uses: client_rule_hits
SELECT client_id, name, country, kyc_status,
       round(coalesce(sum(weight) FILTER (fires), 0), 9) AS total_risk_score,
       coalesce(string_agg(explanation, ', ' ORDER BY rule_no) FILTER (fires), 'None') AS triggered_rules
FROM kyc_clients JOIN client_rule_hits USING (client_id)
GROUP BY ALL
