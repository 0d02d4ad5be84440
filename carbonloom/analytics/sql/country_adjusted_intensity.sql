-- uses: facts
WITH RECURSIVE logs AS (
    SELECT country_name, emission_factor_name AS name, ln(co2e::DOUBLE) AS y
    FROM facts
    WHERE co2e_unit = 'kg' AND co2e > 0 AND emission_factor_name IS NOT NULL
),
fitted AS (
    SELECT *, 0 AS step, 0::DOUBLE AS effect FROM logs
    UNION ALL
    SELECT country_name, name, y, step + 1, avg(y - name_effect) OVER (PARTITION BY country_name)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY name) AS name_effect FROM fitted)
    WHERE step < 10
)
SELECT
    country_name, count(*) AS fact_count, exp(avg(y) - (SELECT avg(y) FROM logs)) AS raw_index,
    exp(max(effect)) AS adjusted_index
FROM fitted
WHERE step = 10
GROUP BY country_name
