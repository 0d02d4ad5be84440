-- uses: shred_factors
SELECT * EXCLUDE (bronze_id, status), bronze_id
FROM shred_factors
WHERE status = 'valid'
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY factor_id)
