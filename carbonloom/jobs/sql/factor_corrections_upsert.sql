-- uses: typed_factors
WITH offers AS (
    SELECT *, (activity_id, name, sector, category, source, region, year, unit_type, unit, factor)
        AS content
    FROM typed_factors
    WHERE status = 'valid'
    QUALIFY row_number() OVER (
        PARTITION BY factor_id, batch ORDER BY fetched_at DESC, bronze_id DESC
    ) = 1
)
SELECT
    factor_id, activity_id, name, sector, category, source, region, year, unit_type, unit, factor,
    first_value(fetched_at) OVER in_turn AS created,
    if(content IS DISTINCT FROM lag(content) OVER in_turn, fetched_at, created) AS modified,
    CASE
        WHEN batch = 1 THEN 'absent'
        WHEN lag(batch) OVER in_turn IS NULL THEN 'inserted'
        WHEN modified = created THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM offers
WINDOW in_turn AS (PARTITION BY factor_id ORDER BY batch)
QUALIFY lead(batch) OVER in_turn IS NULL
