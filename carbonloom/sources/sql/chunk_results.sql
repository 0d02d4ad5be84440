-- uses: chunk_replies
SELECT
    *, result ->> '$.emission_factor.activity_id' AS activity_id,
    result ->> '$.emission_factor.id' AS factor_id
FROM (
    SELECT
        run_id, chunk_no, (generate_subscripts(results, 1) - 1)::INTEGER AS pos, call_id,
        unnest(results) AS result
    FROM chunk_replies
)
