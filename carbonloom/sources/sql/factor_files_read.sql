-- uses: factor_objects
SELECT
    doc ->> 'id' AS factor_id,
    doc ->> 'source_dataset' AS source_dataset,
    try_cast(regexp_extract(doc ->> 'year_released', '^ *([+-]?\d+) *$', 1) AS INTEGER)
        AS year_released,
    try_cast(doc ->> 'uncertainty' AS DOUBLE) AS uncertainty,
    if(json_type(doc, 'scopes') = 'ARRAY', doc ->> '$.scopes[*]', NULL) AS scopes,
    if(json_type(doc, 'data_quality_flags') = 'ARRAY', doc ->> '$.data_quality_flags[*]', NULL)
        AS data_quality_flags,
    try_cast(doc ->> '$.constituent_gases.co2' AS DOUBLE) AS co2,
    try_cast(doc ->> '$.constituent_gases.ch4' AS DOUBLE) AS ch4,
    doc ->> '$.data_version_information.status' AS version_status,
    if(
        json_type(doc, 'additional_indicators') = 'OBJECT',
        list_sort(json_keys(doc, 'additional_indicators')),
        NULL
    ) AS indicator_names
FROM factor_objects
WHERE doc IS NOT NULL
