-- uses: silver_factors_load, silver_regions_load
SELECT silver_factors_load.*, country_name
FROM silver_factors_load LEFT JOIN silver_regions_load ON region_code = region
