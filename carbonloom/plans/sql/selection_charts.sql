-- uses: emissions_report
SELECT
    s.selection_id, r.country_name, avg(r.avg_co2e) AS avg_co2e,
    count(r.record_count) AS report_rows
FROM (SELECT DISTINCT * FROM dashboard_selections) s
LEFT JOIN emissions_report r
    ON r.sector_name = s.sector_name AND r.year = s.year
    AND list_contains(s.country_names, r.country_name)
GROUP BY s.selection_id, r.country_name
