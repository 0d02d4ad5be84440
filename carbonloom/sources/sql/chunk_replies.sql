-- The earliest usable reply to each chunk.
SELECT
    run_id, chunk_no, min(call_id) AS call_id,
    json_extract(arg_min(body, call_id), '$.results[*]') AS results
FROM estimate_responses
WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
GROUP BY run_id, chunk_no
