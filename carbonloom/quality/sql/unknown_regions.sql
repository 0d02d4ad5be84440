-- uses: facts, silver_regions_load, silver_factors_load
SELECT
    region_code,
    (SELECT count(*) FROM silver_factors_load WHERE region = r.region_code) AS factor_count,
    (SELECT count(*) FROM facts WHERE facts.region_code = r.region_code) AS fact_count,
    countries.country_name AS suggested_country
FROM silver_regions_load r
LEFT JOIN countries ON alpha_2 = upper(regexp_extract(region_code, '[A-Za-z]+'))
WHERE upper(split_part(region_code, '-', 1)) NOT IN (SELECT alpha_2 FROM countries)
