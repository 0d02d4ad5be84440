-- All columns but the surrogate id.
-- uses: silver_regions_load
SELECT *, 'upstream.' || region_code AS source_system_key, 'upstream' AS source_system_code
FROM silver_regions_load
