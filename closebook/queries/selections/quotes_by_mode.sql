-- uses: timed_quotes
SELECT DISTINCT ON (quote_id) quote_id, symbol, trade_time, open, low, high, last_price, close, volume
FROM timed_quotes
WHERE mode = 'd'
