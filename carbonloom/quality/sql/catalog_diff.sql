-- uses: records_landed, silver_factors_load
WITH typed AS (
    SELECT
        landing_no, record, record ->> 'id' AS factor_id,
        try_cast(regexp_extract(record ->> 'year', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
        try_cast(regexp_extract(record ->> 'factor', '^ *([-+.\deE]+) *$', 1) AS DECIMAL(36, 18))
            AS factor
    FROM records_landed
),
new AS (
    SELECT * FROM typed
    WHERE factor_id IS NOT NULL
        AND (year IS NULL) = ((record ->> 'year') IS NULL)
        AND (factor IS NULL) = ((record ->> 'factor') IS NULL)
    QUALIFY landing_no = min(landing_no) OVER (PARTITION BY factor_id)
),
compared AS (
    SELECT factor_id, landing_no, bronze_id, list_filter([
        if(old.activity_id IS DISTINCT FROM (record ->> 'activity_id'), 'activity_id', NULL),
        if(old.category IS DISTINCT FROM (record ->> 'category'), 'category', NULL),
        if(old.factor IS DISTINCT FROM new.factor, 'factor', NULL),
        if(old.name IS DISTINCT FROM (record ->> 'name'), 'name', NULL),
        if(old.region IS DISTINCT FROM (record ->> 'region'), 'region', NULL),
        if(old.sector IS DISTINCT FROM (record ->> 'sector'), 'sector', NULL),
        if(old.source IS DISTINCT FROM (record ->> 'source'), 'source', NULL),
        if(old.unit IS DISTINCT FROM (record ->> 'unit'), 'unit', NULL),
        if(old.unit_type IS DISTINCT FROM (record ->> 'unit_type'), 'unit_type', NULL),
        if(old.year IS DISTINCT FROM new.year, 'year', NULL)
    ], lambda field: field IS NOT NULL) AS differing
    FROM silver_factors_load old FULL JOIN new USING (factor_id)
)
SELECT
    factor_id,
    CASE
        WHEN bronze_id IS NULL THEN 'added'
        WHEN landing_no IS NULL THEN 'not_seen'
        WHEN len(differing) > 0 THEN 'changed'
        ELSE 'same'
    END AS change,
    if(change = 'changed', differing, []) AS changed_fields
FROM compared
