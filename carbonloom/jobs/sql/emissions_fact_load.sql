-- All columns but the surrogate id.
-- uses: facts
SELECT *, 'upstream' AS source_system_code FROM facts
