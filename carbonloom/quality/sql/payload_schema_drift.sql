-- uses: typed_documents
WITH outer_members AS (
    SELECT feed, bronze_id, fetched_at, member.key AS path, member.type, member.value
    FROM typed_documents, json_each(if(status = 'malformed_json', '{}', raw_data)) member
),
members AS (
    SELECT * EXCLUDE (value) FROM outer_members
    UNION ALL
    SELECT feed, bronze_id, fetched_at, o.path || '.' || member.key, member.type
    FROM outer_members o, json_each(if(o.type = 'OBJECT', o.value, '{}')) member
)
SELECT
    feed, path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT bronze_id) AS documents,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY ALL
