-- The earliest usable reply to each page.
-- uses: search_calls
SELECT
    run_id, sector, page, response_id,
    json_extract(doc, '$.results[*]') AS results,
    len(results) AS records,
    try_cast(regexp_extract(doc -> 'total_results', '^-?\d+$') AS BIGINT) AS total_results
FROM search_calls
WHERE doc IS NOT NULL
QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, sector, page)
