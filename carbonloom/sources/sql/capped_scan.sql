-- A page is still read if the pages before it hold fewer than 60 records.
-- uses: records_read
SELECT
    run_id, sector, page, pos, records_before + pos + 1 AS record_no, record ->> 'id' AS factor_id
FROM records_read
WHERE records_before < 60
