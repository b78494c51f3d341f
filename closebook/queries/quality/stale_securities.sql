-- uses: daily
SELECT
    secid, ticker, last_date,
    len(list_filter(range(last_date + 1, DATE '2024-11-02', INTERVAL 1 DAY), lambda day: isodow(day) <= 5))::INT
        AS weekdays_behind
FROM securities LEFT JOIN (SELECT secid, max(date) AS last_date FROM daily GROUP BY secid) USING (secid)
WHERE active AND (last_date IS NULL OR last_date < DATE '2024-11-01')
