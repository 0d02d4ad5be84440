-- uses: typed_documents
SELECT feed, bronze_id, status AS reason, bad_fields, raw_data, fetched_at
FROM typed_documents
WHERE status <> 'valid'
