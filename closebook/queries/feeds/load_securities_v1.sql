-- uses: records
SELECT
    record ->> 'ticker' AS symbol,
    record ->> 'figi' AS figi,
    record ->> 'stock_exchange' AS exchange,
    record ->> 'security_name' AS security_name,
    record ->> 'security_type' AS security_type,
    try_cast(record ->> 'primary_security' AS BOOLEAN) AS primary_security,
    record ->> 'currency' AS currency,
    record ->> 'market_sector' AS market_sector,
    record ->> 'figi_ticker' AS figi_ticker,
    record ->> 'composite_figi_ticker' AS cfigi_ticker,
    try_cast(record ->> 'delisted_security' AS BOOLEAN) AS delisted_security,
    try_cast(record ->> 'last_crsp_adj_date' AS DATE) AS last_crsp_adj_date
FROM records
WHERE endpoint = 'securities_v1'
QUALIFY row_number() OVER (PARTITION BY symbol, figi, exchange ORDER BY request_id, page_no, pos) = 1
