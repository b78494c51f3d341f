-- uses: history_lines
SELECT
    path,
    count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (NOT valid) AS n_rejected,
    min(date) FILTER (valid) AS first_date,
    max(date) FILTER (valid) AS last_date
FROM history_files LEFT JOIN history_lines USING (path)
GROUP BY path
