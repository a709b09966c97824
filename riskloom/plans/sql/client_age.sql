-- Each client's age in years of 365 days, beside the stored one.
-- uses: typed_clients
SELECT client_id, date_of_birth, years AS age, c.age AS stored_age, years - c.age AS age_gap
FROM (SELECT *, floor((DATE '2025-06-30' - date_of_birth) / 365)::BIGINT AS years FROM typed_clients) c
