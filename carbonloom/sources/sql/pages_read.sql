-- uses: scan_steps, page_replies
SELECT * FROM scan_steps JOIN page_replies USING (run_id, sector, page) WHERE page > 0
