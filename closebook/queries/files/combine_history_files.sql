-- uses: history_lines
SELECT
    symbol, timezone('UTC', utc_time) AS datetime,
    open, high, low, close, adjusted_close, volume, dividend_amount, split_coefficient
FROM history_lines
WHERE valid
