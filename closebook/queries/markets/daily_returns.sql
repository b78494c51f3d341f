-- uses: returns
SELECT
    secid, date,
    lag(date) OVER series AS previous_date,
    own + 1 AS gross_return,
    CASE WHEN row_number() OVER series >= 20 THEN avg(adj_close::DOUBLE) OVER (series ROWS 19 PRECEDING) END
        AS average_20,
    adj_close::DOUBLE / max(adj_close::DOUBLE) OVER series AS peak_ratio
FROM returns
WINDOW series AS (PARTITION BY secid ORDER BY date)
