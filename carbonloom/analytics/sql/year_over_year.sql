-- uses: emissions_report
SELECT
    country_name, sector_name, year, emission_factor_name, co2e_unit, activity_unit, avg_factor,
    lag(year) OVER series AS previous_year, lag(avg_factor) OVER series AS previous_factor,
    avg_factor / nullif(previous_factor, 0) AS factor_ratio
FROM emissions_report
WHERE avg_factor IS NOT NULL
WINDOW series AS (
    PARTITION BY country_name, sector_name, emission_factor_name, co2e_unit, activity_unit
    ORDER BY year
)
