-- The status that each client's latest document implies, beside the stored one.
-- uses: latest_documents
SELECT client_id, document_id,
       CASE verification_status WHEN 'Verified' THEN 'Verified' WHEN 'Pending' THEN 'Pending'
            WHEN 'Failed' THEN 'Under Review' END AS derived_status,
       kyc_status AS stored_status,
       derived_status IS DISTINCT FROM kyc_status AS differs
FROM kyc_clients LEFT JOIN latest_documents USING (client_id)
