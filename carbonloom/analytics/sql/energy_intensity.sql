-- uses: facts
WITH rates AS (
    SELECT
        country_name, year,
        (co2e::DOUBLE * grams / 1000) / nullif(activity_value::DOUBLE * megajoules / 3.6, 0) AS rate
    FROM facts
    LEFT JOIN (VALUES ('g', 1e0), ('kg', 1e3), ('t', 1e6)) mass (symbol, grams)
        ON mass.symbol = lower(trim(co2e_unit, ' '))
    LEFT JOIN (
        VALUES
            ('kwh', 3.6e0), ('mwh', 3.6e3), ('gwh', 3.6e6), ('mj', 1e0), ('gj', 1e3), ('tj', 1e6),
            ('mmbtu', 1055.055852e0)
    ) energy (symbol, megajoules)
        ON energy.symbol = lower(trim(activity_unit, ' '))
)
SELECT
    country_name, year, count(*) AS fact_count, count(rate) AS converted, median(rate) AS kg_per_kwh
FROM rates
GROUP BY ALL
