-- The records of the runs without a failed scan.
-- uses: records_read, paged_scan
SELECT *, row_number() OVER (ORDER BY run_id, scan_order, sector, page, pos) AS landing_no
FROM records_read
WHERE run_id NOT IN (SELECT run_id FROM paged_scan WHERE stop_reason = 'failed')
