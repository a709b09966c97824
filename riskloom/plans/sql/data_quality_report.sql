-- Null, blank and invalid values per column of the three core inputs.
WITH cells AS (
    SELECT 'kyc_clients' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM kyc_clients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'kyc_documents', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM kyc_documents) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'kyc_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM kyc_transactions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND NOT CASE
           WHEN column_name LIKE '%date%'
               THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(cell AS DATE) IS NOT NULL
           WHEN column_name = 'transaction_amount'
               THEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)
           WHEN column_name LIKE '%country' THEN cell IN (SELECT country FROM country_ratings)
           WHEN column_name = 'kyc_status' THEN cell IN ('Verified', 'Pending', 'Under Review')
           WHEN column_name = 'customer_type' THEN cell IN ('Individual', 'Business', 'Corporate')
           WHEN column_name = 'document_type' THEN cell IN ('Passport', 'ID Card', 'Utility Bill', 'Bank Statement')
           WHEN column_name = 'verification_status' THEN cell IN ('Verified', 'Pending', 'Failed')
           WHEN column_name = 'transaction_type' THEN cell IN ('Deposit', 'Withdrawal', 'Transfer', 'Investment')
           WHEN column_name = 'status' THEN cell IN ('Completed', 'Pending', 'Failed')
           ELSE true
       END) AS invalid_count
FROM cells
GROUP BY table_name, column_name
