-- uses: typed_estimates
SELECT
    to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS records,
    count(*) FILTER (status = 'malformed_json') AS malformed,
    count(*) FILTER (status = 'null_id') AS null_ids,
    count(*) FILTER (status = 'bad_cast') AS bad_casts,
    avg(if(status = 'valid', 0, 1)) AS reject_rate
FROM typed_estimates
GROUP BY ALL
