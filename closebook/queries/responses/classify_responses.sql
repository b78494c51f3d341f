-- uses: responses
SELECT
    payload_id,
    CASE
        WHEN status = 401 THEN 'unauthorized'
        WHEN status = 403 THEN 'forbidden'
        WHEN status = 404 THEN 'not_found'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status = 500 THEN 'server_error'
        WHEN status = 503 THEN 'unavailable'
        WHEN NOT usable THEN 'error'
        WHEN endpoint <> 'time_series' OR len(json_keys(doc)) >= 2 THEN 'ok'
        WHEN (doc ->> 'Error Message') ILIKE '%invalid api call%' THEN 'invalid_call'
        WHEN (doc ->> 'Information') ILIKE '%higher api call%' THEN 'rate_limited'
        ELSE 'error'
    END AS outcome,
    coalesce(status IN (429, 500, 503), false) AS retryable
FROM responses
