-- uses: facts
SELECT
    country_name, sector_name, year, emission_factor_name, co2e_unit, activity_unit,
    favg(co2e::DOUBLE) AS avg_co2e, min(co2e) AS min_co2e, max(co2e) AS max_co2e,
    favg(co2e::DOUBLE / nullif(activity_value, 0)::DOUBLE) AS avg_factor, count(*) AS record_count
FROM facts
GROUP BY ALL
