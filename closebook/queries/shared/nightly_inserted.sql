-- uses: nightly_found
-- The bars that the nightly load inserts.
SELECT secid, date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume
FROM nightly_found ANTI JOIN security_prices USING (secid, date, frequency, intraperiod)
WHERE fits
QUALIFY row_number() OVER (PARTITION BY secid, date, frequency, intraperiod ORDER BY request_id, page_no, pos) = 1
