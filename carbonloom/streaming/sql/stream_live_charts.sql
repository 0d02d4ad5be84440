-- uses: emissions_report
SELECT
    sector_name, year, country_name, avg(avg_co2e) AS avg_co2e, count(*) AS report_rows,
    sum(record_count)::BIGINT AS record_count
FROM emissions_report
GROUP BY ALL
