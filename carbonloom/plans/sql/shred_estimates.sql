-- uses: typed_estimates
SELECT
    bronze_id, status, factor_id, activity_id, emission_factor_name, region, year, source,
    co2e, co2e_unit, activity_value, activity_unit
FROM typed_estimates
