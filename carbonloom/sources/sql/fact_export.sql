-- uses: facts
SELECT *, if(year = 2021, 2, 1) AS export_no FROM facts
