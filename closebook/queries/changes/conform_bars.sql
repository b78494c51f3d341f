-- uses: conformed_bars
SELECT bar_id, secid, date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume, reasons
FROM conformed_bars
