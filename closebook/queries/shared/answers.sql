-- uses: responses
-- The first usable response of each page, and whether it ends its request.
SELECT
    *,
    CASE paging
        WHEN 'numbered' THEN coalesce(try_cast(doc ->> 'total_pages' AS DOUBLE) <= page_no, true)
        WHEN 'cursor' THEN (doc ->> 'next_page') IS NULL
        ELSE true
    END AS ends
FROM responses
WHERE usable AND page_no >= 1
QUALIFY row_number() OVER (PARTITION BY endpoint, request_id, page_no ORDER BY payload_id) = 1
