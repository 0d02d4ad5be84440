-- uses: results_landed
SELECT run_id, chunk_no, pos, landing_no AS bronze_id, activity_id, factor_id FROM results_landed
