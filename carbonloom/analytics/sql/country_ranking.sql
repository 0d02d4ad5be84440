-- uses: facts, emissions_report
WITH charted AS (
    SELECT sector_name, year, country_name, avg(avg_co2e) AS chart_co2e
    FROM emissions_report
    WHERE co2e_unit = 'kg' AND avg_co2e IS NOT NULL AND country_name <> 'Unknown'
    GROUP BY ALL
),
weighted AS (
    SELECT
        sector_name, year, country_name, favg(co2e::DOUBLE) AS fact_co2e, count(co2e) AS fact_count
    FROM facts WHERE co2e_unit = 'kg' GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (PARTITION BY sector_name, year ORDER BY chart_co2e))::INTEGER AS country_rank,
    (count(*) OVER (PARTITION BY sector_name, year))::INTEGER AS country_count
FROM charted JOIN weighted USING (sector_name, year, country_name)
