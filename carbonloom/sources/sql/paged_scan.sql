-- uses: scan_steps
SELECT
    run_id, sector, max(page) AS pages_read, max(so_far) AS records,
    coalesce(max(stop_reason), 'failed') AS stop_reason
FROM scan_steps
GROUP BY run_id, sector
