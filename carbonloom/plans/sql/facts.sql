-- The estimates that have a factor with a sector, a known region and a known year.
-- uses: silver_estimates_load, silver_factors_load, silver_regions_load
SELECT
    'upstream.' || e.factor_id AS source_system_key, r.region_code, r.country_name,
    f.sector AS sector_name, e.year, f.name AS emission_factor_name,
    e.co2e, e.co2e_unit, e.activity_value, e.activity_unit
FROM silver_estimates_load e
JOIN silver_factors_load f USING (factor_id)
JOIN silver_regions_load r ON r.region_code = e.region
WHERE f.sector IS NOT NULL AND e.year IN (SELECT year FROM silver_factors_load)
