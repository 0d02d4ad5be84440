-- uses: typed_factors, typed_estimates
WITH valid AS (
    SELECT 'factors' AS feed, factor_id, bronze_id, [
        activity_id, name, sector, category, source, region, year::VARCHAR, unit_type, unit,
        factor::VARCHAR
    ] AS content
    FROM typed_factors WHERE status = 'valid'
    UNION ALL
    SELECT 'estimates', factor_id, bronze_id, [
        activity_id, emission_factor_name, region, year::VARCHAR, source, co2e::VARCHAR, co2e_unit,
        activity_value::VARCHAR, activity_unit
    ]
    FROM typed_estimates WHERE status = 'valid'
),
compared AS (
    SELECT *, content IS DISTINCT FROM first_value(content) OVER copies AS is_ignored
    FROM valid
    WINDOW copies AS (PARTITION BY feed, factor_id ORDER BY bronze_id)
)
SELECT
    feed, factor_id, count(*) AS copies, count(DISTINCT content) AS versions,
    min(bronze_id) AS kept_bronze_id, count(*) FILTER (is_ignored) AS ignored_rows,
    min(bronze_id) FILTER (is_ignored) AS first_ignored_id
FROM compared
GROUP BY feed, factor_id
HAVING versions > 1
