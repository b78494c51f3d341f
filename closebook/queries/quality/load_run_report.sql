SELECT
    table_name,
    date_trunc('month', day)::DATE AS month,
    count(*) AS n_runs,
    count(DISTINCT day) AS n_days,
    sum(elapsed_seconds) AS total_seconds,
    max(elapsed_seconds) AS longest_seconds,
    sum(num_new_records)::BIGINT AS rows_found,
    sum(num_insert_records)::BIGINT AS rows_inserted
FROM (SELECT *, timezone('US/Eastern', start_datetime)::DATE AS day FROM update_log)
GROUP BY ALL
