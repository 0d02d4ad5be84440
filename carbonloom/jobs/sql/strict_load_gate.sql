-- uses: typed_documents
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS load_date FROM typed_documents
),
days AS (
    SELECT
        feed, load_date, count(*) AS row_count, count(*) FILTER (status <> 'valid') AS bad_rows,
        min(bronze_id) FILTER (status <> 'valid') AS first_bad_id, bad_rows = 0 AS accepted
    FROM dated GROUP BY feed, load_date
),
arrivals AS (
    SELECT feed, factor_id, min(load_date) AS load_date
    FROM dated JOIN days USING (feed, load_date)
    WHERE accepted GROUP BY feed, factor_id
)
SELECT days.*, count(factor_id) AS inserted
FROM days LEFT JOIN arrivals USING (feed, load_date)
GROUP BY ALL
