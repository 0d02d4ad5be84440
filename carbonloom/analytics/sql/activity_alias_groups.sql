-- uses: silver_factors_load
WITH RECURSIVE named AS (
    SELECT
        activity_id, count(*) AS factors,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS alias
    FROM silver_factors_load WHERE activity_id IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT activity_id, activity_id AS other FROM named
    UNION
    SELECT reached.activity_id, b.activity_id
    FROM reached
    JOIN named a ON a.activity_id = reached.other
    JOIN named b ON b.alias = a.alias AND a.alias <> ''
)
SELECT
    activity_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_activities,
    (sum(factors) OVER (PARTITION BY group_id))::BIGINT AS group_factors
FROM (SELECT activity_id, min(other) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT activity_id, sum(factors) AS factors FROM named GROUP BY ALL) USING (activity_id)
