-- uses: typed_documents
SELECT feed, factor_id, batch, bronze_id, name, region, year, amount
FROM typed_documents
WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY feed, factor_id ORDER BY batch, bronze_id) = 1
