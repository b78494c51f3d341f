-- The dates that each security needs on 2024-11-04.
SELECT
    secid,
    coalesce(max_date + CASE isodow(max_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END, DATE '2024-11-04' - 18250)
        AS start_date,
    DATE '2024-11-04' AS end_date,
    max_date IS NULL AS is_new,
    CASE WHEN start_date = end_date THEN 'snapshot' WHEN start_date > end_date THEN 'skip' ELSE 'range' END AS route
FROM securities LEFT JOIN prices_log USING (secid)
