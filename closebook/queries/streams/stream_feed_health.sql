SELECT
    source,
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS n_responses,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status IN (500, 503)) AS n_server_errors,
    n_responses - n_ok - n_throttled - n_server_errors AS n_other
FROM raw_payloads
GROUP BY source, hour_start
