-- Every factor document typed and validated, with its batch in a two-step load.
-- uses: factor_objects
SELECT
    bronze_id, raw_data, fetched_at,
    if(fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS batch,
    doc ->> 'id' AS factor_id,
    doc ->> 'activity_id' AS activity_id,
    doc ->> 'name' AS name,
    doc ->> 'sector' AS sector,
    doc ->> 'category' AS category,
    doc ->> 'source' AS source,
    doc ->> 'region' AS region,
    try_cast(regexp_extract(doc ->> 'year', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
    doc ->> 'unit_type' AS unit_type,
    doc ->> 'unit' AS unit,
    try_cast(regexp_extract(doc ->> 'factor', '^ *([-+.\deE]+) *$', 1) AS DECIMAL(36, 18))
        AS factor,
    list_filter([
        if((doc ->> 'factor') IS NOT NULL AND factor IS NULL, 'factor', NULL),
        if((doc ->> 'year') IS NOT NULL AND year IS NULL, 'year', NULL)
    ], lambda field: field IS NOT NULL) AS bad_fields,
    CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN factor_id IS NULL THEN 'null_id'
        WHEN len(bad_fields) > 0 THEN 'bad_cast'
        ELSE 'valid'
    END AS status
FROM factor_objects
