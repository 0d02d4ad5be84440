-- uses: typed_factors, merged_factors
SELECT
    row_number() OVER (ORDER BY landed.bronze_id) AS new_bronze_id,
    landed.bronze_id AS old_bronze_id, factor_id, silver.batch AS silver_batch
FROM typed_factors landed LEFT JOIN merged_factors silver USING (factor_id)
WHERE landed.batch = 2
