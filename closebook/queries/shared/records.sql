-- uses: whole_pages
-- The records of complete paged requests. Measures are quoted so that they keep all their digits.
SELECT
    endpoint, request_id, page_no, asked, first_security,
    unnest(list) AS record,
    (generate_subscripts(list, 1) - 1)::INT AS pos
FROM (
    SELECT
        *,
        regexp_replace(body, '((?:open|low|high|close|volume)"\s*:)\s*(-?\d[^,}\s]*)', '\1"\2"', 'g')::JSON AS exact,
        CASE WHEN bare THEN [exact] ELSE json_extract(exact -> list_name, '$[*]') END AS list
    FROM whole_pages
    WHERE paging <> 'none'
)
