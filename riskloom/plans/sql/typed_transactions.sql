-- The feed with unreadable amounts and dates as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(transaction_amount AS DOUBLE))
         THEN TRY_CAST(transaction_amount AS DOUBLE) END AS transaction_amount,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date
)
FROM kyc_transactions
