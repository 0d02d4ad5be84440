-- uses: emissions_report
SELECT *
FROM emissions_report
WHERE sector_name = 'Energy' AND year = 2021
    AND country_name IN ('United States', 'Germany', 'France', 'Canada', 'Belgium')
