SELECT
    secid, date, frequency, intraperiod,
    count(*) AS n_rows, count(DISTINCT close) AS n_closes, min(bar_id) AS first_bar_id, max(bar_id) AS last_bar_id
FROM feed_bars
WHERE secid IS NOT NULL AND date IS NOT NULL AND frequency IS NOT NULL AND intraperiod IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
