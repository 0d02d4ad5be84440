-- uses: silver_factors_load, silver_estimates_load
SELECT *
FROM (
    SELECT
        factor_id,
        unnest(['activity_id', 'name', 'region', 'source', 'year']) AS field,
        unnest([f.activity_id, f.name, f.region, f.source, f.year::VARCHAR]) AS factor_value,
        unnest([e.activity_id, e.emission_factor_name, e.region, e.source, e.year::VARCHAR])
            AS estimate_value
    FROM silver_factors_load f JOIN silver_estimates_load e USING (factor_id)
)
WHERE factor_value IS DISTINCT FROM estimate_value
