-- Weeks in which five or more senders send small sums to one receiver.
-- uses: transfers
WITH small AS (
    SELECT * FROM transfers WHERE amount < 3000
), senders AS (
    SELECT w.receiver AS receiver_id, w.sent_on AS window_end, sender, count(*) AS sent, sum(amount) AS amount,
           any_value(CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END) AS address
    FROM (SELECT DISTINCT receiver, sent_on FROM small) w
    JOIN small t ON t.receiver = w.receiver AND w.sent_on - t.sent_on BETWEEN 0 AND 6
    LEFT JOIN kyc_clients ON client_id = sender
    GROUP BY ALL
)
SELECT receiver_id, window_end, count(*) AS sender_count, sum(sent)::BIGINT AS transfer_count,
       sum(amount) AS total_amount, count(*) FILTER (sharing > 1) AS related_senders
FROM (SELECT *, count(address) OVER (PARTITION BY receiver_id, window_end, address) AS sharing FROM senders)
GROUP BY ALL
HAVING sender_count >= 5
