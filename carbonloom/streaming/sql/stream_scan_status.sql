-- uses: paged_scan, page_replies
SELECT
    run_id, sector, pages_read, records, stop_reason <> 'failed' AS complete,
    if(complete, NULL, pages_read + 1) AS waiting_for,
    (coalesce(answered, 0) - pages_read)::INTEGER AS unread_pages
FROM paged_scan
LEFT JOIN (SELECT run_id, sector, count(*) AS answered FROM page_replies GROUP BY ALL)
    USING (run_id, sector)
