-- The client master with unreadable dates as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
    CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(registration_date AS DATE) END AS registration_date
)
FROM kyc_clients
