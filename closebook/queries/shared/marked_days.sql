-- uses: daily
-- Every weekday within a security's mark, numbered, and whether its daily bar is missing.
SELECT
    secid, date, daily.secid IS NULL AS missing,
    row_number() OVER (PARTITION BY secid ORDER BY date) AS number,
    count(daily.secid) OVER (PARTITION BY secid ORDER BY date) AS bars_so_far
FROM (SELECT secid, unnest(generate_series(min_date, max_date, INTERVAL 1 DAY))::DATE AS date FROM prices_log)
LEFT JOIN daily USING (secid, date)
WHERE isodow(date) <= 5
