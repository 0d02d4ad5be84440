-- All columns but the surrogate id.
-- uses: silver_factors_load
SELECT DISTINCT
    sector AS sector_name, concat('upstream.', sector) AS source_system_key,
    'upstream' AS source_system_code
FROM silver_factors_load
