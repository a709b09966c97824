-- What rating each country High would do to alerts and rejections.
-- uses: scored_transactions, enriched_clients
WITH abroad AS (
    SELECT client_id, destination_country, count(*) AS payments FROM scored_transactions WHERE is_abroad GROUP BY ALL
)
SELECT country,
       (SELECT count(*) FROM scored_transactions WHERE destination_country = r.country) AS transactions_rescored,
       (SELECT count(*) FROM scored_transactions WHERE destination_country = r.country AND transaction_risk_score = 0)
           AS transactions_newly_flagged,
       (SELECT count(*)
        FROM abroad JOIN enriched_clients USING (client_id)
        WHERE destination_country = r.country
          AND high_risk_cross_border_count <= 2 AND high_risk_cross_border_count + payments > 2)
           AS clients_newly_exposed,
       (SELECT count(*) FROM kyc_clients WHERE country = r.country AND kyc_status = 'Verified')
           AS clients_newly_rejected
FROM country_ratings r
WHERE risk_level IS DISTINCT FROM 'High'
