-- Every estimate document typed and validated, with its batch in a two-step load.
-- uses: estimate_objects
SELECT
    bronze_id, raw_data, fetched_at,
    if(fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS batch,
    doc ->> '$.emission_factor.id' AS factor_id,
    doc ->> '$.emission_factor.activity_id' AS activity_id,
    doc ->> '$.emission_factor.name' AS emission_factor_name,
    doc ->> '$.emission_factor.region' AS region,
    doc ->> '$.emission_factor.year' AS year_text,
    doc ->> '$.emission_factor.source' AS source,
    doc ->> '$.co2e' AS co2e_text,
    doc ->> '$.co2e_unit' AS co2e_unit,
    doc ->> '$.activity_data.activity_value' AS value_text,
    doc ->> '$.activity_data.activity_unit' AS activity_unit,
    try_cast(regexp_extract(year_text, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
    try_cast(regexp_extract(co2e_text, '^ *([-+.\deE]+) *$', 1) AS DECIMAL(36, 18)) AS co2e,
    try_cast(regexp_extract(value_text, '^ *([-+.\deE]+) *$', 1) AS DECIMAL(36, 18))
        AS activity_value,
    list_filter([
        if(value_text IS NOT NULL AND activity_value IS NULL, 'activity_value', NULL),
        if(co2e_text IS NOT NULL AND co2e IS NULL, 'co2e', NULL),
        if(year_text IS NOT NULL AND year IS NULL, 'year', NULL)
    ], lambda field: field IS NOT NULL) AS bad_fields,
    CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN factor_id IS NULL THEN 'null_id'
        WHEN len(bad_fields) > 0 THEN 'bad_cast'
        ELSE 'valid'
    END AS status
FROM estimate_objects
