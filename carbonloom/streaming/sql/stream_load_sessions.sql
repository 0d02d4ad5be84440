WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER by_time > 1800000000 AS opens
    FROM raw_factors
    WINDOW by_time AS (PARTITION BY sector ORDER BY fetched_at)
)
SELECT
    sector, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(*) AS records,
    min(bronze_id) AS lowest_bronze_id, max(bronze_id) AS highest_bronze_id
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sector ORDER BY fetched_at) AS session_no
    FROM marked
)
GROUP BY sector, session_no
