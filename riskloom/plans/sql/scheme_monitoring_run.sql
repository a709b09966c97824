-- The alerts of all detectors of schemes, merged into cases.
-- uses: activity_bursts, circular_flows, round_trip_transfers, behaviour_shift_after_review, smurfing_fan_in, structuring_alerts, client_rule_summary
WITH alerts (pattern, client_id, alert_date) AS (
    SELECT 'burst', client_id, transaction_date FROM activity_bursts
    UNION SELECT 'circle', client_a, opened_on FROM circular_flows
    UNION SELECT 'round_trip', client_id, transaction_date FROM round_trip_transfers
    UNION SELECT 'shift', client_id, opened_on FROM behaviour_shift_after_review WHERE shift IN ('dropped', 'surged')
    UNION SELECT 'smurfing', receiver_id, window_end FROM smurfing_fan_in
    UNION SELECT 'structuring', client_id, window_end FROM structuring_alerts
), openings AS (
    SELECT DISTINCT client_id, alert_date AS first_date
    FROM alerts a
    WHERE NOT EXISTS (FROM alerts b WHERE b.client_id = a.client_id AND a.alert_date - b.alert_date BETWEEN 1 AND 30)
)
SELECT a.client_id, first_date, max(alert_date) AS last_date, count(*) AS alert_count,
       count(DISTINCT pattern)::INT AS pattern_count, string_agg(DISTINCT pattern, ', ' ORDER BY pattern) AS patterns,
       max(total_risk_score) AS total_risk_score
FROM alerts a
ASOF JOIN openings o ON a.client_id = o.client_id AND alert_date >= first_date
LEFT JOIN client_rule_summary s ON s.client_id = a.client_id
GROUP BY ALL
