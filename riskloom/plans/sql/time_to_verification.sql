-- The Kaplan-Meier estimate of the wait for a verified document, per customer type.
-- uses: typed_clients, typed_documents
WITH firsts AS (
    SELECT client_id, min(upload_date) AS verified_on
    FROM typed_documents
    WHERE verification_status = 'Verified' AND upload_date <= DATE '2025-06-30'
    GROUP BY client_id
), daily AS (
    SELECT coalesce(customer_type, 'Unknown') AS customer_type,
           greatest(coalesce(verified_on, DATE '2025-06-30') - registration_date, 0)::INT AS waiting_days,
           count(verified_on) AS verified_clients, count(*) - count(verified_on) AS censored_clients
    FROM typed_clients LEFT JOIN firsts USING (client_id)
    WHERE registration_date <= DATE '2025-06-30'
    GROUP BY 1, 2
), waiting AS (
    SELECT customer_type, waiting_days,
           (sum(verified_clients + censored_clients)
                OVER (PARTITION BY customer_type ORDER BY waiting_days DESC))::BIGINT AS waiting_clients,
           verified_clients, censored_clients
    FROM daily
)
SELECT *, product(1 - verified_clients / waiting_clients) OVER (PARTITION BY customer_type ORDER BY waiting_days)
              AS unverified_share
FROM waiting
