-- uses: typed_documents, facts, silver_factors_load
WITH origins AS (
    SELECT
        feed, factor_id, min(bronze_id) AS bronze_id, arg_min(fetched_at, bronze_id) AS fetched_at,
        count(*) AS copies
    FROM typed_documents WHERE status = 'valid' GROUP BY feed, factor_id
)
SELECT
    source_system_key, kept.source,
    f.bronze_id AS factor_bronze_id, f.fetched_at AS factor_fetched_at, f.copies AS factor_copies,
    e.bronze_id AS estimate_bronze_id, e.fetched_at AS estimate_fetched_at,
    e.copies AS estimate_copies
FROM facts
JOIN silver_factors_load kept ON source_system_key = 'upstream.' || kept.factor_id
JOIN origins f ON f.feed = 'factors' AND f.factor_id = kept.factor_id
JOIN origins e ON e.feed = 'estimates' AND e.factor_id = kept.factor_id
