-- The landed estimate documents; doc is null unless the payload is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(raw_data AS JSON)) = 'OBJECT' THEN raw_data END AS doc
FROM raw_estimates
