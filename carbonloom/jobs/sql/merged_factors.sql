-- The silver factors after two batches: the earlier batch wins, then the lower id.
-- uses: typed_factors
SELECT * FROM typed_factors WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY factor_id ORDER BY batch, bronze_id) = 1
