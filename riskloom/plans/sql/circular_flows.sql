-- Large transfers that return through two other clients within two weeks.
-- uses: transfers
WITH large AS (SELECT * FROM transfers WHERE amount > 10000)
SELECT a.transaction_id AS opening_id, a.sender AS client_a, b.sender AS client_b, c.sender AS client_c,
       a.sent_on AS opened_on, a.amount AS opening_amount, min(c.sent_on) AS closed_on
FROM large a
JOIN large b ON b.sender = a.receiver AND b.sent_on >= a.sent_on
JOIN large c ON c.sender = b.receiver AND c.receiver = a.sender AND c.sent_on BETWEEN b.sent_on AND a.sent_on + 14
GROUP BY ALL
