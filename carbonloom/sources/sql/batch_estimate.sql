-- uses: run_requests, chunk_replies, chunk_results
WITH asked AS (
    SELECT
        run_id, chunk_no, count(*)::INTEGER AS request_count,
        count(*) FILTER (is_answered IS NULL) AS unanswered
    FROM run_requests
    LEFT JOIN (
        SELECT DISTINCT run_id, chunk_no, activity_id, true AS is_answered FROM chunk_results
    )
        USING (run_id, chunk_no, activity_id)
    GROUP BY ALL
),
refused AS (
    SELECT run_id, chunk_no, count(*) AS n FROM chunk_results WHERE factor_id IS NULL GROUP BY ALL
)
SELECT
    run_id, chunk_no, request_count, call_id, coalesce(len(results), 0) AS result_count,
    coalesce(refused.n, 0) AS refusals, unanswered,
    (sum(result_count) OVER (PARTITION BY run_id ORDER BY chunk_no))::BIGINT AS total_so_far
FROM asked
LEFT JOIN chunk_replies USING (run_id, chunk_no)
LEFT JOIN refused USING (run_id, chunk_no)
