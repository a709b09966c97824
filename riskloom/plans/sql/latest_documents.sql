-- The latest document of each client id.
-- uses: typed_documents
SELECT *
FROM typed_documents
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY upload_date DESC NULLS LAST, document_id DESC) = 1
