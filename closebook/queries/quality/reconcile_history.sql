-- uses: history_lines, active_tickers, daily
SELECT
    symbol, secid,
    count(*) AS n_days,
    count(*) FILTER (agrees) AS n_equal,
    count(*) FILTER (NOT agrees) AS n_different,
    count(*) FILTER (agrees IS NULL) AS n_unstored
FROM (
    SELECT symbol, secid, bool_and(h.close = daily.close * 10000) AS agrees
    FROM history_lines AS h LEFT JOIN active_tickers USING (symbol) LEFT JOIN daily USING (secid, date)
    WHERE valid AND h.close IS NOT NULL
    GROUP BY symbol, secid, date
)
GROUP BY symbol, secid
