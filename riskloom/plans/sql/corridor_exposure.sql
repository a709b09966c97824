-- Settled flows between countries, with totals.
-- uses: settled_transactions
WITH flows AS (
    SELECT coalesce(o.country, '(unrated)') AS origin, coalesce(d.country, '(unrated)') AS destination,
           client_id, transaction_amount AS amount, transaction_amount > 10000 OR d.risk_level = 'High' AS flagged
    FROM settled_transactions
    LEFT JOIN country_ratings o ON o.country = origin_country
    LEFT JOIN country_ratings d ON d.country = destination_country
)
SELECT coalesce(origin, '(all)') AS origin_country, coalesce(destination, '(all)') AS destination_country,
       count(*) AS transaction_count, sum(amount) AS total_amount, count(DISTINCT client_id) AS client_count,
       count(*) FILTER (flagged) AS flagged_count, coalesce(sum(amount) FILTER (flagged), 0) AS flagged_amount
FROM flows
GROUP BY CUBE (origin, destination)
