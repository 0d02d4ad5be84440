-- The facts after two batches, with the batch that brought each thing that a fact needs.
-- uses: merged_estimates, merged_factors, dimension_key_stability, silver_regions_load
SELECT
    'upstream.' || e.factor_id AS source_system_key, region_code, country_name,
    f.sector AS sector_name, e.year, f.name AS emission_factor_name,
    e.co2e, e.co2e_unit, e.activity_value, e.activity_unit,
    e.batch AS estimate_batch,
    greatest(e.batch, f.batch, r.first_batch, y.first_batch) AS fact_batch,
    r.first_batch AS region_batch, s.first_batch AS sector_batch, y.first_batch AS year_batch
FROM merged_estimates e
JOIN merged_factors f USING (factor_id)
JOIN silver_regions_load ON region_code = e.region
JOIN dimension_key_stability r ON r.dimension = 'region' AND r.natural_key = e.region
JOIN dimension_key_stability s ON s.dimension = 'sector' AND s.natural_key = f.sector
JOIN dimension_key_stability y ON y.dimension = 'year' AND y.natural_key = e.year::VARCHAR
