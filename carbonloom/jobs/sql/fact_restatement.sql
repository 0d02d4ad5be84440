-- uses: facts, typed_factors, typed_estimates, silver_regions_load
WITH factors AS (
    FROM typed_factors
    WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY factor_id ORDER BY fetched_at DESC, bronze_id DESC) = 1
),
estimates AS (
    FROM typed_estimates
    WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY factor_id ORDER BY fetched_at DESC, bronze_id DESC) = 1
),
restated AS (
    SELECT
        'upstream.' || factor_id AS source_system_key, region_code, country_name,
        f.sector AS sector_name, e.year, f.name AS emission_factor_name,
        co2e, co2e_unit, activity_value, activity_unit
    FROM estimates e
    JOIN factors f USING (factor_id)
    JOIN silver_regions_load ON region_code = e.region
    WHERE f.sector IS NOT NULL AND e.year IN (SELECT year FROM factors)
),
actions AS (
    SELECT 'unchanged' AS action, * FROM (FROM restated INTERSECT FROM facts)
    UNION ALL
    SELECT 'updated', *
    FROM (FROM restated EXCEPT FROM facts) SEMI JOIN facts USING (source_system_key)
    UNION ALL
    SELECT 'inserted', * FROM restated ANTI JOIN facts USING (source_system_key)
    UNION ALL
    SELECT 'withdrawn', * FROM facts ANTI JOIN restated USING (source_system_key)
)
SELECT source_system_key, actions.* EXCLUDE (source_system_key), facts.co2e AS old_co2e
FROM actions LEFT JOIN facts USING (source_system_key)
