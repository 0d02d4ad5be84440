-- uses: silver_estimates_load
SELECT
    activity_id, year, co2e_unit, count(DISTINCT region) AS region_count,
    first(region ORDER BY co2e, region) AS lowest_region, min(co2e) AS lowest_co2e,
    first(region ORDER BY co2e DESC, region) AS highest_region, max(co2e) AS highest_co2e,
    if(lowest_co2e > 0, highest_co2e::DOUBLE / lowest_co2e::DOUBLE, NULL) AS spread
FROM silver_estimates_load
WHERE COLUMNS(['activity_id', 'year', 'region', 'co2e', 'co2e_unit']) IS NOT NULL
GROUP BY activity_id, year, co2e_unit
HAVING region_count > 1
