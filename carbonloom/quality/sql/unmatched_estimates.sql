-- uses: silver_estimates_load, silver_factors_load, typed_factors
SELECT
    factor_id,
    CASE
        WHEN f.bronze_id IS NULL THEN 'no_factor'
        WHEN (e.region IN (SELECT region FROM typed_factors)) IS NOT TRUE THEN 'no_region'
        WHEN f.sector IS NULL THEN 'no_sector'
        WHEN (e.year IN (SELECT year FROM silver_factors_load)) IS NOT TRUE THEN 'no_year'
    END AS reason,
    e.region, e.year, e.co2e
FROM silver_estimates_load e LEFT JOIN silver_factors_load f USING (factor_id)
WHERE reason IS NOT NULL
