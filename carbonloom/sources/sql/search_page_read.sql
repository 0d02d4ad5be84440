-- uses: page_replies
SELECT
    run_id, sector, page, pos, response_id, total_results,
    record ->> 'id' AS factor_id, record ->> 'name' AS name, record ->> 'region' AS region
FROM (
    SELECT *, (generate_subscripts(results, 1) - 1)::INTEGER AS pos, unnest(results) AS record
    FROM page_replies
)
