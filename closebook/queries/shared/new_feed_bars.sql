-- uses: conformed_bars
-- The first fitting row of feed_bars for each key that is not stored yet.
SELECT secid, date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume, bar_id
FROM conformed_bars ANTI JOIN security_prices USING (secid, date, frequency, intraperiod)
WHERE fits
QUALIFY row_number() OVER (PARTITION BY secid, date, frequency, intraperiod ORDER BY bar_id) = 1
