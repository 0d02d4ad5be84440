-- uses: merged_facts
SELECT * EXCLUDE (region_batch, sector_batch, year_batch) FROM merged_facts
