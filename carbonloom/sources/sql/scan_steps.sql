-- Each scan walked one page at a time, from page 0, which stands for its start.
-- uses: search_calls, page_replies
WITH RECURSIVE steps AS (
    SELECT DISTINCT
        run_id, sector, scan_order, 0 AS page, 0::BIGINT AS so_far, NULL::VARCHAR AS stop_reason
    FROM search_calls JOIN sectors USING (sector)
    UNION ALL
    SELECT
        s.run_id, s.sector, s.scan_order, r.page, s.so_far + r.records,
        CASE
            WHEN s.so_far + r.records >= 9999999 THEN 'cap'
            WHEN s.so_far + r.records >= coalesce(r.total_results, 0) THEN 'total'
            WHEN r.records = 0 THEN 'empty'
        END
    FROM steps s
    JOIN page_replies r ON r.run_id = s.run_id AND r.sector = s.sector AND r.page = s.page + 1
    WHERE s.stop_reason IS NULL
)
SELECT * FROM steps
