-- uses: pages_read
SELECT
    run_id, sector, scan_order, page, so_far - records AS records_before,
    (generate_subscripts(results, 1) - 1)::INTEGER AS pos, unnest(results) AS record
FROM pages_read
