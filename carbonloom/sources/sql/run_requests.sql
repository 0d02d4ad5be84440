-- The estimate requests of each run, with their chunks.
-- uses: records_landed
SELECT
    run_id, record ->> 'activity_id' AS activity_id,
    ((row_number() OVER (PARTITION BY run_id ORDER BY landing_no) - 1) // 100)::INTEGER AS chunk_no
FROM records_landed
WHERE (record ->> 'unit_type') = 'Energy' AND (record ->> 'activity_id') IS NOT NULL
