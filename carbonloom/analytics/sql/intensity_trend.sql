-- uses: emissions_report
SELECT
    country_name, sector_name, emission_factor_name, co2e_unit, activity_unit,
    count(*)::INTEGER AS year_count, max(year) AS last_year, regr_slope(avg_factor, year) AS slope,
    regr_intercept(avg_factor, year) + slope * (last_year + 1.0) AS next_factor
FROM emissions_report
WHERE avg_factor IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
