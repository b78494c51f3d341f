-- uses: responses
WITH RECURSIVE
links AS (
    SELECT endpoint, request_id, params.next_page AS token, doc ->> 'next_page' AS next, list_length, payload_id
    FROM responses
    WHERE paging = 'cursor' AND usable
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_id, token ORDER BY payload_id) = 1
),
walk AS (
    SELECT endpoint, request_id, next, [payload_id] AS visited, list_length::BIGINT AS n_records
    FROM links
    WHERE token IS NULL
    UNION ALL
    SELECT l.endpoint, l.request_id, l.next, list_append(visited, payload_id), n_records + list_length::BIGINT
    FROM walk AS w JOIN links AS l ON l.endpoint = w.endpoint AND l.request_id = w.request_id AND l.token = w.next
    WHERE NOT list_contains(visited, payload_id)
),
ends AS (FROM walk QUALIFY row_number() OVER (PARTITION BY endpoint, request_id ORDER BY len(visited) DESC) = 1)
SELECT
    r.endpoint, r.request_id,
    CASE
        WHEN visited IS NOT NULL AND ends.next IS NULL THEN 'complete'
        WHEN l.token IS NOT NULL THEN 'loop'
        ELSE 'broken'
    END AS ending,
    coalesce(len(visited), 0)::INT AS n_pages,
    coalesce(n_records, 0) AS n_records,
    visited[-1] AS last_payload_id
FROM (SELECT DISTINCT endpoint, request_id FROM responses WHERE paging = 'cursor') AS r
LEFT JOIN ends USING (endpoint, request_id)
LEFT JOIN links AS l ON l.endpoint = r.endpoint AND l.request_id = r.request_id AND l.token = ends.next
