-- Each client's risk after twenty steps of inheriting half of its senders' risk.
-- uses: transfers, client_rule_summary
WITH RECURSIVE flows AS (
    SELECT sender, receiver, sum(amount) AS amount
    FROM transfers
    WHERE sender IN (SELECT client_id FROM kyc_clients) AND receiver IN (SELECT client_id FROM kyc_clients)
    GROUP BY ALL
), risks (step, client_id, own_score, sender_count, risk) AS (
    SELECT 0, client_id, total_risk_score, 0::BIGINT, total_risk_score FROM client_rule_summary
    UNION ALL
    SELECT own.step + 1, own.client_id, own.own_score, count(sender),
           coalesce(own.own_score / 2 + sum(amount * other.risk) / sum(amount) / 2, own.own_score)
    FROM risks own
    LEFT JOIN flows ON receiver = own.client_id
    LEFT JOIN risks other ON other.client_id = sender
    WHERE own.step < 20
    GROUP BY own.step, own.client_id, own.own_score
)
SELECT client_id, own_score, sender_count, risk AS network_risk FROM risks WHERE step = 20
