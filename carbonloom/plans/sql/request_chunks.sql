-- uses: estimate_requests
SELECT
    chunk_no, count(*)::INTEGER AS request_count,
    min(bronze_id) AS first_bronze_id, max(bronze_id) AS last_bronze_id,
    list(activity_id ORDER BY bronze_id) AS activity_ids
FROM (
    SELECT *, (row_number() OVER (ORDER BY bronze_id) - 1) // 100 AS chunk_no FROM estimate_requests
)
GROUP BY chunk_no
