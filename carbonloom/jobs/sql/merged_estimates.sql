-- The silver estimates after two batches: the earlier batch wins, then the lower id.
-- uses: typed_estimates
SELECT * FROM typed_estimates WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY factor_id ORDER BY batch, bronze_id) = 1
