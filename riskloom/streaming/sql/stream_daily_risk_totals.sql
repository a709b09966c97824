-- Timely and late totals per day and destination risk level.
-- uses: stream_transaction_intake
SELECT transaction_date, coalesce(risk_level, 'Unrated') AS destination_risk_level,
       count(*) FILTER (delay_days <= 3) AS timely_count,
       coalesce(sum(transaction_amount) FILTER (delay_days <= 3), 0) AS timely_amount,
       count(*) FILTER (delay_days <= 3 AND transaction_amount > 10000) AS large_count,
       count(*) FILTER (delay_days > 3) AS late_count,
       coalesce(sum(transaction_amount) FILTER (delay_days > 3), 0) AS late_amount
FROM stream_transaction_intake LEFT JOIN country_ratings ON country = destination_country
WHERE transaction_date IS NOT NULL
GROUP BY ALL
