-- uses: emissions_report
SELECT
    'year' AS facet, year::VARCHAR AS value, count(*) AS report_rows,
    (row_number() OVER (ORDER BY year))::INTEGER AS sort_order
FROM emissions_report GROUP BY year
UNION ALL
SELECT 'country', country_name, count(*), NULL FROM emissions_report GROUP BY country_name
UNION ALL
SELECT 'sector', sector_name, count(*), NULL FROM emissions_report GROUP BY sector_name
