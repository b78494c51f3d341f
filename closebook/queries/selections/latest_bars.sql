-- uses: daily
SELECT
    secid, date, (row_number() OVER (PARTITION BY secid ORDER BY date DESC))::INT AS recency,
    open, close, high, low, volume
FROM daily
QUALIFY recency <= 100
