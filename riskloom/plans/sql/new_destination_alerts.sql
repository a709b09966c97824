-- An established client's first payments to a rated country.
-- uses: settled_transactions
WITH firsts AS (
    SELECT client_id, destination_country, risk_level, min(transaction_date) AS first_date
    FROM settled_transactions JOIN country_ratings ON country = destination_country
    GROUP BY ALL
)
SELECT client_id, f.destination_country, first_date,
       count(*) FILTER (transaction_date < first_date) AS prior_count,
       sum(transaction_amount) FILTER (
           transaction_date = first_date AND t.destination_country = f.destination_country
       ) AS first_day_amount,
       risk_level AS destination_risk_level
FROM firsts f JOIN settled_transactions t USING (client_id)
GROUP BY ALL
HAVING prior_count >= 10
