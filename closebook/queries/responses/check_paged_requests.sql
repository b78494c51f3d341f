-- uses: leading_answers
SELECT
    endpoint, request_id,
    coalesce(ended, false) AS complete,
    coalesce(n_answers, 0)::INT AS n_pages,
    CASE WHEN NOT complete THEN n_pages + 1 END AS missing_page,
    CASE WHEN complete THEN if(bare, n_answers, n_listed)::BIGINT END AS n_records,
    n_responses
FROM (SELECT endpoint, request_id, count(*) AS n_responses FROM responses WHERE paging <> 'none' GROUP BY ALL)
LEFT JOIN (
    SELECT
        endpoint, request_id, bool_or(ends) AS ended, count(*) AS n_answers,
        bool_or(list_length IS NULL) AS bare, sum(list_length) AS n_listed
    FROM leading_answers
    GROUP BY ALL
) USING (endpoint, request_id)
