-- The typed feed with marks for unreadable text.
-- uses: typed_transactions
SELECT t.* EXCLUDE (payment_reference),
       given.transaction_amount IS NOT NULL AND t.transaction_amount IS NULL AS bad_amount,
       given.transaction_date IS NOT NULL AND t.transaction_date IS NULL AS bad_date
FROM typed_transactions t JOIN (SELECT DISTINCT * FROM kyc_transactions) given USING (transaction_id)
