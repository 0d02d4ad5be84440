-- All columns but the numbers of files.
-- uses: typed_factors, typed_estimates, merged_facts
SELECT
    table_name, count(*) FILTER (batch = 1) AS rows_before, rows_before AS rows_after,
    0::BIGINT AS rows_changed, count(*) AS rows_final
FROM (
    SELECT 'bronze.emission_factors', batch FROM typed_factors
    UNION ALL SELECT 'bronze.estimates', batch FROM typed_estimates
    UNION ALL SELECT 'silver.emission_factors', batch FROM merged_factors
    UNION ALL SELECT 'silver.estimates', batch FROM merged_estimates
    UNION ALL SELECT 'gold.emission_factors_fact', fact_batch FROM merged_facts
    UNION ALL SELECT 'gold.' || dimension || '_dim', first_batch FROM dimension_key_stability
    UNION ALL
    SELECT 'silver.regions', first_batch FROM dimension_key_stability WHERE dimension = 'region'
) stored (table_name, batch)
GROUP BY table_name
