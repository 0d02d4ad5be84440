-- uses: transform_job, region_dim_load, sector_dim_load, year_dim_load, emissions_report
SELECT
    layer, object_name, if(object_name LIKE '%_vw', 'view', 'table') AS kind,
    0::BIGINT AS rows_at_start, rows_at_end
FROM (
    SELECT 'bronze', 'emission_factors', count(*) FROM raw_factors
    UNION ALL SELECT 'bronze', 'estimates', count(*) FROM raw_estimates
    UNION ALL SELECT 'silver', 'regions', count(*) FROM silver_regions_load
    UNION ALL SELECT 'silver', 'emission_factors', count(*) FROM silver_factors_load
    UNION ALL SELECT 'silver', 'estimates', count(*) FROM silver_estimates_load
    UNION ALL SELECT 'gold', 'region_dim', count(*) FROM region_dim_load
    UNION ALL SELECT 'gold', 'sector_dim', count(*) FROM sector_dim_load
    UNION ALL SELECT 'gold', 'year_dim', count(*) FROM year_dim_load
    UNION ALL SELECT 'gold', 'emission_factors_fact', count(*) FROM facts
    UNION ALL SELECT 'gold', 'emission_factors_fact_vw', count(*) FROM emissions_report
) counts (layer, object_name, rows_at_end)
