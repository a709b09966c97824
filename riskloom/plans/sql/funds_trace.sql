-- Where trails of large transfers from confirmed offenders end.
-- uses: transfers
WITH RECURSIVE sources AS (
    SELECT client_id FROM investigation_outcomes WHERE confirmed
), trails (client_id, reached_on, hops) AS (
    SELECT receiver, sent_on, 1 FROM transfers WHERE amount > 10000 AND sender IN (FROM sources)
    UNION
    SELECT receiver, sent_on, hops + 1
    FROM trails JOIN transfers ON sender = client_id AND sent_on > reached_on AND amount > 10000
)
SELECT client_id, min(reached_on) AS first_reached_on, min(hops) AS hops
FROM trails
WHERE client_id NOT IN (FROM sources)
GROUP BY client_id
