-- uses: conformed_bars
SELECT
    secid, min(date) AS min_date, max(date) AS max_date, count(*) AS n_bars,
    last(close ORDER BY date) FILTER (frequency = 'daily' AND NOT intraperiod) AS last_close
FROM (
    SELECT *
    FROM conformed_bars
    WHERE fits AND exchange_mic IS NULL AND date BETWEEN DATE '1974-11-17' AND DATE '2024-11-04'
    QUALIFY row_number() OVER (PARTITION BY secid, date, frequency, intraperiod ORDER BY bar_id) = 1
)
GROUP BY secid
