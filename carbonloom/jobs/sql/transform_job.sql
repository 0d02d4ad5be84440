-- uses: silver_factors_load, silver_estimates_load, silver_regions_load
SELECT
    'emission_factors' AS table_name, factor_id AS row_key, name AS label, region, year,
    factor AS amount
FROM silver_factors_load
UNION ALL
SELECT 'estimates', factor_id, emission_factor_name, region, year, co2e FROM silver_estimates_load
UNION ALL
SELECT 'regions', region_code, country_name, region_code, NULL, NULL FROM silver_regions_load
