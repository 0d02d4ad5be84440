-- uses: shred_estimates, silver_estimates_load
SELECT
    bronze_id,
    CASE
        WHEN status <> 'valid' THEN status
        WHEN bronze_id IN (SELECT bronze_id FROM silver_estimates_load) THEN 'kept'
        ELSE 'duplicate'
    END AS outcome,
    factor_id, co2e
FROM shred_estimates
