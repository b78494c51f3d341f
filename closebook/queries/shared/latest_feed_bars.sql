-- uses: conformed_bars
-- The last fitting row of feed_bars for each key.
SELECT secid, date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume, bar_id
FROM conformed_bars
WHERE fits
QUALIFY row_number() OVER (PARTITION BY secid, date, frequency, intraperiod ORDER BY bar_id DESC) = 1
