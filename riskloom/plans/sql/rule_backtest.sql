-- Each stock client rule against the outcomes of past investigations.
-- uses: client_rule_hits
WITH labels AS (
    SELECT client_id, bool_or(confirmed) AS positive FROM investigation_outcomes GROUP BY client_id
), hits AS (
    SELECT client_id, label, fires FROM client_rule_hits
    UNION ALL
    SELECT client_id, 'any', bool_or(fires) FROM client_rule_hits GROUP BY client_id
)
SELECT label AS rule_label,
       count(*) FILTER (fires AND positive) AS true_positives,
       count(*) FILTER (fires AND NOT positive) AS false_positives,
       count(*) FILTER (NOT fires AND positive) AS false_negatives,
       count(*) FILTER (NOT fires AND NOT positive) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM hits LEFT JOIN labels USING (client_id)
GROUP BY label
