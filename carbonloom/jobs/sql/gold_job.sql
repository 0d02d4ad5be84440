-- All columns but the surrogate id.
-- uses: facts, region_dim_load, sector_dim_load, year_dim_load
SELECT
    'emission_factors_fact' AS table_name, substr(source_system_key, 10) AS natural_key,
    source_system_key, 1::BIGINT AS fact_count
FROM facts
UNION ALL
SELECT 'region_dim', region_code, d.source_system_key, count(facts.source_system_key)
FROM region_dim_load d LEFT JOIN facts USING (region_code) GROUP BY ALL
UNION ALL
SELECT 'sector_dim', sector_name, d.source_system_key, count(facts.source_system_key)
FROM sector_dim_load d LEFT JOIN facts USING (sector_name) GROUP BY ALL
UNION ALL
SELECT 'year_dim', year::VARCHAR, d.source_system_key, count(facts.source_system_key)
FROM year_dim_load d LEFT JOIN facts USING (year) GROUP BY ALL
