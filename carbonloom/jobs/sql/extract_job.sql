-- uses: paged_scan, records_landed, run_requests, chunk_replies
WITH runs AS (
    SELECT run_id, bool_or(stop_reason = 'failed') AS failed FROM paged_scan GROUP BY ALL
),
factors AS (
    SELECT run_id, count(*) AS landed, count(DISTINCT record ->> 'id') AS ids
    FROM records_landed GROUP BY ALL
),
chunks AS (
    SELECT
        run_id, sum(size)::BIGINT AS requests, bool_or(call_id IS NULL) AS failed,
        sum(len(results))::BIGINT AS results
    FROM (SELECT run_id, chunk_no, count(*) AS size FROM run_requests GROUP BY ALL)
    LEFT JOIN chunk_replies USING (run_id, chunk_no)
    GROUP BY ALL
)
SELECT
    run_id,
    CASE
        WHEN runs.failed THEN 'search_failed'
        WHEN chunks.failed THEN 'estimates_failed'
        ELSE 'complete'
    END AS status,
    coalesce(landed, 0) AS factors_landed, coalesce(ids, 0) AS distinct_factors,
    coalesce(requests, 0) AS requests,
    if(status = 'complete', coalesce(results, 0), 0) AS estimates_landed
FROM runs LEFT JOIN factors USING (run_id) LEFT JOIN chunks USING (run_id)
