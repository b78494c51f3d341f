-- uses: responses
SELECT
    endpoint, request_id, page_no,
    params.identifier AS identifier,
    count(*) OVER page AS n_attempts,
    status AS last_status,
    fetched_at AS last_fetched_at,
    CASE WHEN status IN (429, 500, 503) AND n_attempts < 100 THEN 'retry' ELSE 'give_up' END AS action
FROM responses
WINDOW page AS (PARTITION BY endpoint, request_id, page_no)
QUALIFY NOT bool_or(usable) OVER page AND row_number() OVER (page ORDER BY fetched_at DESC, payload_id DESC) = 1
