-- uses: chunk_results
SELECT * EXCLUDE (result) FROM chunk_results
