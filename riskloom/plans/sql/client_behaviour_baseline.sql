-- Each client's usual amounts, rhythm and destination.
-- uses: settled_transactions
WITH amounts AS (
    SELECT client_id, count(*) AS transaction_count,
           quantile_cont(transaction_amount, 0.5) AS median_amount,
           quantile_cont(transaction_amount, 0.9) AS p90_amount,
           count(DISTINCT transaction_date) AS active_days
    FROM settled_transactions
    GROUP BY client_id
), gaps AS (
    SELECT client_id,
           transaction_date - lag(transaction_date) OVER (PARTITION BY client_id ORDER BY transaction_date) AS gap
    FROM (SELECT DISTINCT client_id, transaction_date FROM settled_transactions)
), favourites AS (
    SELECT client_id, destination_country, count(*) AS visits
    FROM settled_transactions
    WHERE destination_country IS NOT NULL
    GROUP BY client_id, destination_country
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY visits DESC, destination_country) = 1
)
SELECT a.*, (SELECT quantile_cont(gap, 0.5) FROM gaps WHERE client_id = a.client_id) AS median_gap_days,
       destination_country AS usual_destination, visits / transaction_count AS usual_destination_share
FROM amounts a LEFT JOIN favourites USING (client_id)
