-- uses: leading_answers
-- The pages of complete requests, with what page 1 says about the request.
SELECT
    *,
    first(params) OVER request AS asked,
    first(source) OVER request AS first_source,
    first(doc -> 'security') OVER request AS first_security,
    bool_or(list_length IS NULL) OVER request AS bare
FROM leading_answers
WINDOW request AS (
    PARTITION BY endpoint, request_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY bool_or(ends) OVER request
