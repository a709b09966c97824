-- Each document once, with an unreadable date as null.
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(upload_date AS DATE) END AS upload_date
)
FROM kyc_documents
