-- The five client features and their z-scores.
-- uses: enriched_clients
WITH features AS (
    SELECT client_id,
           CASE kyc_status WHEN 'Verified' THEN 0 WHEN 'Under Review' THEN 2 ELSE 1 END AS a,
           cross_border_count AS b, high_risk_cross_border_count AS c, failed_transaction_count AS d,
           coalesce(client_country_aml_score, 0) AS e
    FROM enriched_clients
)
SELECT client_id, a AS kyc_status_encoded, b AS cross_border_count, c AS high_risk_cross_border_count,
       d AS failed_transaction_count, e AS client_country_aml_score,
       coalesce((a - avg(a) OVER ()) / nullif(stddev_pop(a) OVER (), 0), 0) AS z_kyc_status,
       coalesce((b - avg(b) OVER ()) / nullif(stddev_pop(b) OVER (), 0), 0) AS z_cross_border,
       coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0) AS z_high_risk,
       coalesce((d - avg(d) OVER ()) / nullif(stddev_pop(d) OVER (), 0), 0) AS z_failed,
       coalesce((e - avg(e) OVER ()) / nullif(stddev_pop(e) OVER (), 0), 0) AS z_aml_score
FROM features
