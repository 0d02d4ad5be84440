-- The results of the needed chunks of complete runs.
-- uses: chunk_results, run_requests, extract_job
SELECT *, row_number() OVER (ORDER BY run_id, chunk_no, pos) AS landing_no
FROM chunk_results SEMI JOIN run_requests USING (run_id, chunk_no)
WHERE run_id IN (SELECT run_id FROM extract_job WHERE status = 'complete')
