-- The documents of both feeds in the columns that they share.
-- uses: typed_factors, typed_estimates
SELECT
    'factors' AS feed, bronze_id, raw_data, fetched_at, batch, status, bad_fields,
    factor_id, name, region, year, factor AS amount
FROM typed_factors
UNION ALL
SELECT
    'estimates', bronze_id, raw_data, fetched_at, batch, status, bad_fields,
    factor_id, emission_factor_name, region, year, co2e
FROM typed_estimates
