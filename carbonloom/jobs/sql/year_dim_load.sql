-- All columns but the surrogate id.
-- uses: silver_factors_load
SELECT DISTINCT year, 'upstream.' || year AS source_system_key, 'upstream' AS source_system_code
FROM silver_factors_load
WHERE year IS NOT NULL
