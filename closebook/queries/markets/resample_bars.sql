-- uses: daily
SELECT
    secid, coarse AS frequency, max(date) AS date,
    first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS n_days
FROM (
    SELECT *, 'weekly' AS coarse, date_trunc('week', date) AS period FROM daily
    UNION ALL
    SELECT *, 'monthly', date_trunc('month', date) FROM daily
)
GROUP BY secid, coarse, period
