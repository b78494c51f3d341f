-- uses: timed_quotes
SELECT symbol, trade_time, quote_id, mode, last_price, volume
FROM timed_quotes
WHERE symbol IS NOT NULL AND trade_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_time ORDER BY quote_id) = 1
