-- uses: typed_factors
SELECT DISTINCT region AS region_code, coalesce(country_name, 'Unknown') AS country_name
FROM typed_factors LEFT JOIN countries ON alpha_2 = upper(split_part(region, '-', 1))
WHERE region IS NOT NULL
