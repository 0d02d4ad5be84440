-- uses: factor_objects
SELECT
    if(grouping(tag) = 0, 'sector', 'all_factors') AS scope, tag AS requested_sector,
    count(*) AS records,
    count(tag) FILTER (own IS DISTINCT FROM tag) AS other_sector_records
FROM (SELECT doc ->> '_sector' AS tag, doc ->> 'sector' AS own FROM factor_objects)
GROUP BY ROLLUP (tag)
UNION ALL
SELECT 'all_estimates', NULL, count(*), NULL FROM raw_estimates
