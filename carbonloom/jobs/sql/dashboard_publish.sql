-- uses: emissions_report
SELECT 'table' AS part, * FROM emissions_report
UNION ALL BY NAME
SELECT DISTINCT 'option' AS part, country_name FROM emissions_report
UNION ALL BY NAME
SELECT DISTINCT 'option' AS part, sector_name FROM emissions_report
UNION ALL BY NAME
SELECT DISTINCT 'option' AS part, year FROM emissions_report
UNION ALL BY NAME
SELECT 'chart' AS part, country_name, sector_name, year, favg(avg_co2e) AS avg_co2e
FROM emissions_report
GROUP BY ALL
UNION ALL BY NAME
SELECT 'no_data' AS part, *
FROM (
    FROM (SELECT DISTINCT sector_name FROM emissions_report),
        (SELECT DISTINCT year FROM emissions_report)
    EXCEPT
    SELECT sector_name, year FROM emissions_report
)
