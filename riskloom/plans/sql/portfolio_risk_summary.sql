-- Rule risk by home country and customer type.
-- uses: client_rule_summary
SELECT c.country, customer_type, count(*) AS client_count,
       count(*) FILTER (total_risk_score > 0) AS flagged_clients,
       count(*) FILTER (c.kyc_status IS DISTINCT FROM 'Verified') AS unverified_clients,
       avg(total_risk_score) AS mean_score,
       quantile_cont(total_risk_score, 0.5) AS median_score,
       quantile_cont(total_risk_score, 0.9) AS p90_score,
       coalesce(sum(total_amount) FILTER (total_risk_score > 0), 0) AS flagged_amount
FROM enriched_clients c JOIN client_rule_summary USING (client_id)
GROUP BY ALL
