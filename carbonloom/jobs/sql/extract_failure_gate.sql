-- uses: extract_job, paged_scan, run_requests, chunk_replies
WITH failed_calls AS (
    (
        SELECT run_id, 'search' AS feed, sector, pages_read + 1 AS call_no
        FROM paged_scan JOIN sectors USING (sector)
        WHERE stop_reason = 'failed'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY scan_order, sector) = 1
    )
    UNION ALL
    SELECT run_id, 'estimate', NULL, min(chunk_no)
    FROM run_requests ANTI JOIN chunk_replies USING (run_id, chunk_no)
    GROUP BY run_id
),
saved AS (
    SELECT run_id, sector, page AS call_no, response_id AS id, http_status
    FROM search_responses
    WHERE data_version = '20.20' AND access_type = 'public'
    UNION
    SELECT run_id, NULL, chunk_no, call_id, http_status FROM estimate_responses
),
tried AS (
    SELECT f.*, count(id) AS tries, arg_max_null(http_status, id) AS http_status
    FROM failed_calls f
    LEFT JOIN saved s
        ON s.run_id = f.run_id AND s.call_no = f.call_no AND s.sector IS NOT DISTINCT FROM f.sector
    GROUP BY ALL
)
SELECT
    run_id, status = 'complete' AS succeeded, feed, sector, call_no, tries, http_status,
    CASE
        WHEN succeeded THEN NULL
        WHEN tries = 0 THEN 'no_call'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        ELSE 'bad_body'
    END AS cause
FROM extract_job LEFT JOIN tried USING (run_id)
