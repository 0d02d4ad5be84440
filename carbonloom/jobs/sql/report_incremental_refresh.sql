-- uses: merged_facts
SELECT
    country_name, sector_name, year, emission_factor_name, co2e_unit, activity_unit,
    favg(co2e::DOUBLE) AS avg_co2e, min(co2e) AS min_co2e, max(co2e) AS max_co2e,
    favg(co2e::DOUBLE / nullif(activity_value, 0)::DOUBLE) AS avg_factor, count(*) AS record_count,
    count(*) FILTER (fact_batch = 2) AS added_records,
    CASE
        WHEN max(fact_batch) = 1 THEN 'unchanged'
        WHEN min(fact_batch) = 2 THEN 'inserted'
        ELSE 'updated'
    END AS change
FROM merged_facts
GROUP BY ALL
