-- uses: records_landed
SELECT
    run_id, sector AS requested_sector, page, pos, landing_no AS bronze_id,
    record ->> 'sector' AS sector, record ->> 'id' AS factor_id, record ->> 'name' AS name
FROM records_landed
