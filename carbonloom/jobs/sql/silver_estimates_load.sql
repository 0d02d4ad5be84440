-- uses: shred_estimates
SELECT * EXCLUDE (bronze_id, status), bronze_id
FROM shred_estimates
WHERE status = 'valid'
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY factor_id)
