-- uses: history_lines
-- Valid history lines as real prices, once per exchange that lists their symbol.
SELECT
    symbol, exchange, date,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    adjusted_close / 1e4 AS adjusted_close,
    dividend_amount / 1e4 AS dividend_amount,
    split_coefficient / 1e4 AS split_coefficient
FROM history_lines JOIN (SELECT DISTINCT symbol, exchange FROM listings) USING (symbol)
WHERE valid
