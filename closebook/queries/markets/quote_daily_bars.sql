-- uses: timed_quotes
SELECT
    symbol, date,
    first(last_price ORDER BY trade_time, quote_id) AS open,
    min(last_price) AS low,
    max(last_price) AS high,
    last(last_price ORDER BY trade_time, quote_id) AS close,
    max(volume) AS volume,
    count(DISTINCT quote_id) AS n_quotes
FROM timed_quotes
WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND isfinite(last_price)
GROUP BY symbol, date
