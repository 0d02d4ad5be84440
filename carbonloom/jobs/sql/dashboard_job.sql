-- uses: report_slice
SELECT country_name, avg(avg_co2e) AS avg_co2e, count(*) AS report_rows
FROM report_slice
GROUP BY country_name
