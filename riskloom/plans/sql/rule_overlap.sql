-- How often each stock rule fires alone and with each other one.
-- uses: client_rule_hits
WITH hits AS (
    SELECT 'client' AS scope, client_id AS subject, label, fires FROM client_rule_hits
    UNION ALL
    SELECT 'transaction', row_no,
           unnest(['High Transaction Amount', 'High-Risk Country (Origin)', 'High-Risk Country (Destination)',
                   'Cross-Border to High-Risk Country', 'Very large transaction by withdrawal']),
           unnest([is_large, from_high_risk, to_high_risk, to_high_risk AND is_abroad, is_large_withdrawal])
    FROM (SELECT *, row_number() OVER () AS row_no FROM flagged_transactions)
), counted AS (
    SELECT *, count(*) FILTER (fires) OVER (PARTITION BY scope, subject) AS fired FROM hits
)
SELECT scope, a.label AS rule_a, b.label AS rule_b, count(*) FILTER (a.fires) AS hits_a,
       count(*) FILTER (a.fires AND b.fires) AS hits_both,
       count(*) FILTER (a.fires AND a.fired = 1) AS sole_hits_a,
       hits_both / nullif(hits_a, 0) AS overlap
FROM counted a JOIN counted b USING (scope, subject)
GROUP BY scope, a.label, b.label
