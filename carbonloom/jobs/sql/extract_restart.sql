-- Attempt 1 stores a scan's pages for as long as each was answered at its first try.
-- uses: pages_read, search_calls
SELECT
    run_id, sector, page,
    max(if(response_id = first_try, 1, 2)) OVER (PARTITION BY run_id, sector ORDER BY page)
        AS attempt,
    response_id, records
FROM pages_read
JOIN (SELECT run_id, sector, page, min(response_id) AS first_try FROM search_calls GROUP BY ALL)
    USING (run_id, sector, page)
