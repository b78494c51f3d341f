-- uses: listed_securities, security_details
WITH
observations AS (
    SELECT 'securities_v2' AS endpoint, * FROM listed_securities
    UNION ALL BY NAME
    SELECT 'security_v2' AS endpoint, 1 AS page_no, * FROM security_details
),
counting AS (
    SELECT secid, fetched_at AS valid_from, struct_pack(ticker, name, company_id, figi, currency) AS state
    FROM observations
    JOIN (SELECT endpoint, request_id, page_no, fetched_at FROM whole_pages) USING (endpoint, request_id, page_no)
    WHERE secid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY secid, fetched_at ORDER BY endpoint = 'securities_v2', request_id, page_no, pos
    ) = 1
),
opening AS (
    SELECT * FROM counting QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY secid ORDER BY valid_from)
)
SELECT secid, valid_from, lead(valid_from) OVER (PARTITION BY secid ORDER BY valid_from) AS valid_to, state.*
FROM opening
