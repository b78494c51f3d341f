-- uses: whole_pages
-- The looked-up details of securities.
SELECT
    request_id,
    doc ->> 'id' AS secid,
    doc ->> 'company_id' AS company_id,
    doc ->> 'name' AS name,
    doc ->> 'type' AS type,
    doc ->> 'code' AS code,
    doc ->> 'share_class' AS share_class,
    doc ->> 'currency' AS currency,
    try_cast(doc ->> 'round_lot_size' AS DECIMAL(20, 6)) AS round_lot_size,
    doc ->> 'ticker' AS ticker,
    doc ->> 'exchange_ticker' AS exchange_ticker,
    doc ->> 'composite_ticker' AS composite_ticker,
    try_cast(doc -> 'alternate_tickers' AS VARCHAR[]) AS alternate_tickers,
    doc ->> 'figi' AS figi,
    doc ->> 'cik' AS cik,
    doc ->> 'composite_figi' AS composite_figi,
    doc ->> 'share_class_figi' AS share_class_figi,
    doc ->> 'figi_uniqueid' AS figi_uniqueid,
    try_cast(doc ->> 'active' AS BOOLEAN) AS active,
    try_cast(doc ->> 'etf' AS BOOLEAN) AS etf,
    try_cast(doc ->> 'delisted' AS BOOLEAN) AS delisted,
    try_cast(doc ->> 'primary_listing' AS BOOLEAN) AS primary_listing,
    try_cast(doc ->> 'primary_security' AS BOOLEAN) AS primary_security,
    try_cast(doc ->> 'first_stock_price' AS DATE) AS first_stock_price,
    try_cast(doc ->> 'last_stock_price' AS DATE) AS last_stock_price,
    try_cast(doc ->> 'last_stock_price_adjustment' AS DATE) AS last_stock_price_adjustment,
    try_cast(doc ->> 'last_corporate_action' AS DATE) AS last_corporate_action,
    try_cast(doc -> 'previous_tickers' AS VARCHAR[]) AS previous_tickers,
    doc ->> 'listing_exchange_mic' AS listing_exchange_mic
FROM whole_pages
WHERE endpoint = 'security_v2'
