-- uses: typed_factors
WITH valid AS (
    SELECT *, (activity_id, name, sector, category, source, region, year, unit_type, unit, factor)
        AS content
    FROM typed_factors WHERE status = 'valid'
),
starts AS (
    SELECT
        *, row_number() OVER by_time AS row_no, count(*) OVER (PARTITION BY factor_id) AS row_count
    FROM valid
    WINDOW by_time AS (PARTITION BY factor_id ORDER BY fetched_at, bronze_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER by_time
)
SELECT
    factor_id, (row_number() OVER versions)::INTEGER AS version_no,
    activity_id, name, sector, category, source, region, year, unit_type, unit, factor,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    coalesce(lead(row_no) OVER versions, row_count + 1) - row_no AS sightings
FROM starts
WINDOW versions AS (PARTITION BY factor_id ORDER BY row_no)
