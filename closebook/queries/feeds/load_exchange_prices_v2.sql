-- uses: response_bars
SELECT
    request_id, page_no, pos, ticker, secid, company_id, asked.identifier AS exchange_mic,
    date, frequency, intraperiod, open, low, high, close, volume,
    adj_open, adj_low, adj_high, adj_close, adj_volume
FROM response_bars
WHERE endpoint = 'exchange_prices_v2'
