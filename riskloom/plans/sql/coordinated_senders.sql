-- Pairs of senders whose small transfers mostly share receiver and day.
-- uses: transfers
WITH occasions AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS size
    FROM (SELECT DISTINCT sender, receiver, sent_on FROM transfers WHERE amount < 3000)
)
SELECT a.sender AS client_a, b.sender AS client_b, count(*) AS shared_occasions,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity,
       min(sent_on) AS first_date, max(sent_on) AS last_date
FROM occasions a JOIN occasions b USING (receiver, sent_on)
WHERE a.sender < b.sender
GROUP BY ALL
HAVING shared_occasions >= 3 AND similarity >= 0.5
