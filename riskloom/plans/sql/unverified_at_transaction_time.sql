-- Settled transactions without a verified document in force.
-- uses: settled_transactions, typed_documents
WITH days AS (
    SELECT client_id, transaction_date,
           first(d ORDER BY upload_date DESC, document_id DESC) FILTER (upload_date <= transaction_date) AS in_force,
           min(upload_date) FILTER (upload_date > transaction_date AND verification_status = 'Verified')
               AS next_verified_on
    FROM (SELECT DISTINCT client_id, transaction_date FROM settled_transactions)
    JOIN typed_documents d USING (client_id)
    GROUP BY ALL
)
SELECT transaction_id, client_id, transaction_date, transaction_amount, in_force.document_id AS document_id,
       in_force.verification_status AS doc_verification_status, next_verified_on
FROM settled_transactions LEFT JOIN days USING (client_id, transaction_date)
WHERE doc_verification_status IS DISTINCT FROM 'Verified'
