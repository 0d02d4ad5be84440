-- uses: facts
WITH levels AS (
    SELECT *, unnest(range(len(parts)))::INTEGER AS depth
    FROM (SELECT *, string_split(upper(region_code), '-') AS parts FROM facts)
)
SELECT
    array_to_string(parts[:depth + 1], '-') AS area, year, co2e_unit, depth,
    count(*) AS fact_count, count(*) FILTER (depth + 1 = len(parts)) AS own_facts,
    favg(co2e::DOUBLE) AS avg_co2e
FROM levels
GROUP BY ALL
