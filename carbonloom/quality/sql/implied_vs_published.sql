-- uses: silver_factors_load, silver_estimates_load
SELECT
    factor_id, unit, factor AS published, co2e::DOUBLE / activity_value::DOUBLE AS implied,
    CASE
        WHEN NOT coalesce(unit = co2e_unit || '/' || activity_unit, false) THEN 'other_unit'
        WHEN abs(implied - factor::DOUBLE) <= abs(factor::DOUBLE) / 100 * (1 + 1e-12) THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM silver_factors_load JOIN silver_estimates_load USING (factor_id)
WHERE factor IS NOT NULL AND co2e IS NOT NULL AND activity_value <> 0
