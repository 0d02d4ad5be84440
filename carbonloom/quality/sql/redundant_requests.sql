-- uses: silver_factors_load, silver_estimates_load
SELECT
    f.activity_id, f.region, f.year,
    count(*) AS factor_count, count(e.bronze_id) AS estimated_count,
    count(DISTINCT f.source) AS source_count, min(f.factor_id) AS first_factor_id
FROM silver_factors_load f LEFT JOIN silver_estimates_load e USING (factor_id)
WHERE unit_type = 'Energy' AND f.activity_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
