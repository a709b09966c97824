-- Runs of days on which a client had more than five large transactions in a week.
-- uses: typed_transactions
WITH large AS (
    SELECT DISTINCT * FROM typed_transactions WHERE transaction_amount > 10000 AND client_id IS NOT NULL
), breaches AS (
    SELECT client_id, transaction_date + later::INT AS breach_day, count(*) AS in_week
    FROM large, range(8) AS r (later)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING in_week > 5
), episodes AS (
    SELECT client_id, min(breach_day) AS start_date, max(breach_day) AS end_date, max(in_week) AS peak_count
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY breach_day) AS day_no FROM breaches)
    GROUP BY client_id, breach_day - day_no::INT
)
SELECT episodes.*, count(*) AS transaction_count, sum(transaction_amount) AS total_amount
FROM episodes JOIN large USING (client_id)
WHERE transaction_date BETWEEN start_date - 7 AND end_date
GROUP BY ALL
