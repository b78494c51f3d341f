-- uses: patched_prices
SELECT secid, date, frequency, intraperiod, open, low, high, close, volume, adj_close, last_patch_id
FROM patched_prices
WHERE last_patch_id IS NOT NULL
