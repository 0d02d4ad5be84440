-- uses: silver_factors_load, silver_estimates_load
SELECT
    activity_id, region, year, count(*) AS waiting_factors, min(bronze_id) AS first_bronze_id,
    (row_number() OVER (ORDER BY min(bronze_id)) - 1) // 100 AS chunk_no
FROM silver_factors_load ANTI JOIN silver_estimates_load USING (factor_id)
WHERE unit_type = 'Energy' AND activity_id IS NOT NULL
GROUP BY activity_id, region, year
