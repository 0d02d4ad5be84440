-- The distinct search calls for the pinned version and public access; doc is null if unusable.
SELECT DISTINCT
    response_id, run_id, sector, page,
    if(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS doc
FROM search_responses
WHERE data_version = '20.20' AND access_type = 'public'
