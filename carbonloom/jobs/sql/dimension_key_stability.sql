-- All columns but the surrogate ids.
-- uses: typed_factors, merged_factors
SELECT 'region' AS dimension, region AS natural_key, min(batch) AS first_batch
FROM typed_factors WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'sector', sector, min(batch) FROM merged_factors GROUP BY sector
UNION ALL
SELECT 'year', year::VARCHAR, min(batch) FROM merged_factors WHERE year IS NOT NULL GROUP BY year
