-- Every request of the backlog with its earliest usable reply, if it has one.
-- uses: estimate_backlog
SELECT b.*, min(reply_id) AS reply_id, arg_min(body, reply_id) AS body
FROM estimate_backlog b
LEFT JOIN (
    FROM request_replies
    WHERE data_version = '20.20' AND energy = 1000 AND energy_unit = 'kWh' AND http_status = 200
        AND json_type(try_cast(body AS JSON)) = 'OBJECT'
) r
    ON r.activity_id = b.activity_id
    AND r.region IS NOT DISTINCT FROM b.region AND r.year IS NOT DISTINCT FROM b.year
GROUP BY b.activity_id, b.region, b.year, waiting_factors, first_bronze_id, chunk_no
