-- uses: facts
SELECT
    (3 - grouping(country_name) - grouping(sector_name) - grouping(year))::INTEGER AS level,
    co2e_unit, country_name, sector_name, year,
    count(*) AS record_count, count(DISTINCT emission_factor_name) AS factor_names,
    favg(co2e::DOUBLE) AS avg_co2e, min(co2e) AS min_co2e, max(co2e) AS max_co2e
FROM facts
GROUP BY co2e_unit, ROLLUP (country_name, sector_name, year)
