-- uses: timed_quotes
SELECT
    symbol,
    timezone('UTC', date_trunc('hour', timezone('UTC', trade_time))) AS hour_start,
    first(last_price ORDER BY trade_time, quote_id) AS open,
    min(last_price) AS low,
    max(last_price) AS high,
    last(last_price ORDER BY trade_time, quote_id) AS close,
    max(trade_time) AS last_trade_time
FROM timed_quotes
WHERE symbol IS NOT NULL AND mode IN ('r', 'i') AND isfinite(last_price) AND trade_time IS NOT NULL
GROUP BY ALL
