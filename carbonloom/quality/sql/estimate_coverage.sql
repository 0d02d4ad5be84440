-- uses: facts, silver_factors_load, silver_estimates_load, silver_regions_load
SELECT
    r.country_name, f.sector, count(*) AS factors,
    count(*) FILTER (unit_type = 'Energy') AS energy_factors,
    count(e.bronze_id) FILTER (unit_type = 'Energy') AS estimated,
    count(source_system_key) FILTER (unit_type = 'Energy') AS reported,
    reported / nullif(energy_factors, 0) AS coverage
FROM silver_factors_load f
LEFT JOIN silver_regions_load r ON r.region_code = f.region
LEFT JOIN silver_estimates_load e USING (factor_id)
LEFT JOIN facts ON source_system_key = 'upstream.' || f.factor_id
GROUP BY r.country_name, f.sector
