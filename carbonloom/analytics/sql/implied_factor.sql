-- uses: silver_estimates_load
SELECT
    activity_id, year, co2e_unit, activity_unit, count(*) AS estimate_count,
    count(ratio) AS ratio_count, favg(ratio) AS avg_factor, min(ratio) AS min_factor,
    max(ratio) AS max_factor
FROM (
    SELECT *, co2e::DOUBLE / nullif(activity_value, 0)::DOUBLE AS ratio FROM silver_estimates_load
)
GROUP BY ALL
