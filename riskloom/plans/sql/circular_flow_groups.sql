-- The ids that can reach each other along large transfers.
-- uses: transfers
WITH RECURSIVE large AS (
    SELECT sender, receiver, sum(amount) AS amount FROM transfers WHERE amount > 10000 GROUP BY ALL
), reach (origin, target) AS (
    SELECT sender, receiver FROM large
    UNION
    SELECT origin, receiver FROM reach JOIN large ON sender = target
), members AS (
    SELECT there.origin AS client_id, min(there.target) AS ring_id, count(*) AS ring_size
    FROM reach there JOIN reach back ON back.origin = there.target AND back.target = there.origin
    GROUP BY ALL
)
SELECT m.client_id, m.ring_id, m.ring_size, sum(amount) AS sent_in_ring
FROM members m
JOIN large ON sender = m.client_id
JOIN members other ON other.client_id = receiver AND other.ring_id = m.ring_id
GROUP BY ALL
