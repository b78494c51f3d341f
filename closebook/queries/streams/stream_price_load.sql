-- uses: response_bars
SELECT secid, date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume
FROM response_bars
JOIN (
    SELECT endpoint, request_id, max(payload_id) AS finished_by FROM whole_pages GROUP BY ALL
) USING (endpoint, request_id)
ANTI JOIN security_prices USING (secid, date, frequency, intraperiod)
WHERE fits
QUALIFY row_number() OVER (PARTITION BY secid, date, frequency, intraperiod ORDER BY finished_by, page_no, pos) = 1
