WITH calls AS (
    SELECT DISTINCT
        'search' AS feed, 200000 AS pause, response_id AS id, run_id, http_status, body, fetched_at,
        [sector, page::VARCHAR, data_version, access_type] AS request
    FROM search_responses
    UNION ALL
    SELECT DISTINCT
        'estimate', 500000, call_id, run_id, http_status, body, fetched_at, [chunk_no::VARCHAR]
    FROM estimate_responses
),
timed AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_run AS waited
    FROM calls
    WINDOW in_run AS (PARTITION BY feed, run_id ORDER BY fetched_at)
)
SELECT
    feed, run_id, count(*) AS calls,
    count(*) - count(*) FILTER (http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT')
        AS failed_calls,
    count(*) FILTER (http_status = 429) AS throttled_calls,
    count(*) - count(DISTINCT request) AS repeat_calls,
    count(*) FILTER (waited < pause) AS hasty_calls,
    min(fetched_at) AS first_call, max(fetched_at) AS last_call
FROM timed
GROUP BY feed, run_id
