-- uses: answers
-- A request's answers from page 1 up to its first ending page or its first gap.
SELECT *
FROM answers
WINDOW so_far AS (PARTITION BY endpoint, request_id ORDER BY page_no)
QUALIFY row_number() OVER so_far = page_no AND sum(ends::INT) OVER so_far = ends::INT
