-- uses: whole_pages
SELECT first_source AS source, count(*) AS n_requests, sum(cost)::BIGINT AS credits, max(latest) AS last_request
FROM (
    SELECT
        first_source,
        if(
            bool_and(coalesce(json_type(doc -> 'api_call_credits') IN ('BIGINT', 'UBIGINT'), false)),
            sum(try_cast(doc ->> 'api_call_credits' AS BIGINT)),
            1
        ) AS cost,
        max(fetched_at) AS latest
    FROM whole_pages
    WHERE endpoint <> 'time_series' OR len(json_keys(doc)) >= 2
    GROUP BY first_source, endpoint, request_id
)
GROUP BY first_source
