-- uses: typed_documents, unmatched_estimates, silver_estimates_load
SELECT stage, outcome, count(*) AS row_count
FROM (
    SELECT
        'bronze_' || feed AS stage,
        CASE
            WHEN status <> 'valid' THEN status
            WHEN bronze_id = min(bronze_id) OVER (PARTITION BY feed, status, factor_id) THEN 'kept'
            ELSE 'duplicate'
        END AS outcome
    FROM typed_documents
    UNION ALL
    SELECT 'silver_estimates', coalesce(reason, 'loaded')
    FROM silver_estimates_load LEFT JOIN unmatched_estimates USING (factor_id)
)
GROUP BY ALL
