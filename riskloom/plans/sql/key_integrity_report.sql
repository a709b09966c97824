-- Every value that breaks a declared key or relationship.
WITH cells AS (
    SELECT 'kyc_clients' AS table_name, *
    FROM (SELECT client_id::VARCHAR AS client_id, country FROM kyc_clients) UNPIVOT (key_value FOR column_name IN (*))
    UNION ALL
    SELECT 'kyc_documents', *
    FROM (SELECT COLUMNS('_id$')::VARCHAR FROM kyc_documents) UNPIVOT (key_value FOR column_name IN (*))
    UNION ALL
    SELECT 'kyc_transactions', *
    FROM (SELECT COLUMNS('_id$|_country$')::VARCHAR FROM kyc_transactions) UNPIVOT (key_value FOR column_name IN (*))
), counted AS (
    SELECT table_name, column_name, key_value, count(*) AS row_count FROM cells GROUP BY ALL
), papers AS (
    SELECT client_id::VARCHAR AS key_value, count(DISTINCT document_id) AS documents FROM kyc_documents GROUP BY ALL
)
SELECT table_name, column_name, problem, key_value, row_count
FROM counted LEFT JOIN papers USING (key_value),
     unnest(['repeated', 'unknown_client', 'unknown_country', 'several_documents', 'no_document']) AS p (problem)
WHERE CASE problem
    WHEN 'repeated' THEN column_name IN ('transaction_id', 'document_id') AND row_count > 1
    WHEN 'unknown_client' THEN column_name IN ('client_id', 'counterparty_id')
        AND key_value NOT IN (SELECT client_id::VARCHAR FROM kyc_clients)
    WHEN 'unknown_country' THEN column_name LIKE '%country' AND key_value NOT IN (SELECT country FROM country_ratings)
    WHEN 'several_documents' THEN table_name = 'kyc_documents' AND column_name = 'client_id' AND documents > 1
    ELSE table_name = 'kyc_clients' AND column_name = 'client_id' AND documents IS NULL
END
