-- uses: facts
SELECT
    source_system_key, implied, median(implied) OVER peers AS peer_median,
    count(*) OVER peers AS peer_count, if(implied > peer_median, 'high', 'low') AS direction
FROM (SELECT *, co2e::DOUBLE / activity_value::DOUBLE AS implied FROM facts)
WHERE co2e > 0 AND activity_value > 0
WINDOW peers AS (PARTITION BY country_name, emission_factor_name, co2e_unit, activity_unit)
QUALIFY peer_count >= 5 AND implied NOT BETWEEN peer_median / 5 AND peer_median * 5
