-- uses: timed_quotes
SELECT symbol, mode, quote_id, trade_time, last_price, volume
FROM timed_quotes
WHERE symbol IS NOT NULL AND mode IN ('r', 'i', 'd') AND trade_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, mode ORDER BY trade_time DESC, quote_id DESC) = 1
