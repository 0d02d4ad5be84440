-- uses: typed_factors
SELECT
    bronze_id, status, factor_id, activity_id, name, sector, category, source, region, year,
    unit_type, unit, factor
FROM typed_factors
