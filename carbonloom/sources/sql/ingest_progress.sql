-- uses: pages_read, records_read
WITH ids AS (SELECT DISTINCT run_id, sector, page, record ->> 'id' AS id FROM records_read),
new AS (
    SELECT run_id, sector, page, count(id) AS new_ids
    FROM ids
    WHERE NOT EXISTS (
        FROM ids earlier
        WHERE earlier.run_id = ids.run_id AND earlier.sector = ids.sector
            AND earlier.id = ids.id AND earlier.page < ids.page
    )
    GROUP BY ALL
)
SELECT
    run_id, sector, page, records AS fetched, so_far AS total_so_far,
    coalesce(new_ids, 0) AS new_ids,
    if(total_results < so_far, 0, total_results - so_far) AS remaining
FROM pages_read LEFT JOIN new USING (run_id, sector, page)
