-- The landed feed: each transaction once, with the delay of its posting.
-- uses: typed_transactions
SELECT DISTINCT * EXCLUDE (payment_reference), (posted_at::DATE - transaction_date)::INT AS delay_days
FROM typed_transactions
