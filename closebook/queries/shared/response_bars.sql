-- uses: records
-- The bars of both cursor price endpoints in the price table's types, and whether each fits that table.
SELECT
    endpoint, request_id, page_no, pos, asked,
    CASE endpoint WHEN 'prices_v2' THEN first_security ELSE record -> 'security' END AS owner,
    owner ->> 'ticker' AS ticker,
    owner ->> 'id' AS secid,
    owner ->> 'company_id' AS company_id,
    CASE WHEN length(record ->> 'date') = 10 THEN try_cast(record ->> 'date' AS DATE) END AS date,
    record ->> 'frequency' AS frequency,
    try_cast(record ->> 'intraperiod' AS BOOLEAN) AS intraperiod,
    try_cast(record ->> 'open' AS DECIMAL(20, 6)) AS open,
    try_cast(record ->> 'low' AS DECIMAL(20, 6)) AS low,
    try_cast(record ->> 'high' AS DECIMAL(20, 6)) AS high,
    try_cast(record ->> 'close' AS DECIMAL(20, 6)) AS close,
    try_cast(trunc(try_cast(record ->> 'volume' AS DECIMAL(38, 18))) AS BIGINT) AS volume,
    try_cast(record ->> 'adj_open' AS DECIMAL(38, 20)) AS adj_open,
    try_cast(record ->> 'adj_low' AS DECIMAL(38, 20)) AS adj_low,
    try_cast(record ->> 'adj_high' AS DECIMAL(38, 20)) AS adj_high,
    try_cast(record ->> 'adj_close' AS DECIMAL(38, 20)) AS adj_close,
    try_cast(record ->> 'adj_volume' AS DECIMAL(38, 20)) AS adj_volume,
    len(list_filter(
        ['open', 'low', 'high', 'close', 'volume', 'adj_open', 'adj_low', 'adj_high', 'adj_close', 'adj_volume'],
        lambda name: NOT isnan(try_cast(record ->> name AS DOUBLE))
    )) AS n_numbers,
    coalesce(
        secid IN (SELECT secid FROM securities)
        AND length(secid) <= 50 AND length(frequency) <= 50 AND date IS NOT NULL AND intraperiod IS NOT NULL
        AND n_numbers = list_count([open, low, high, close, volume])
            + list_count([adj_open, adj_low, adj_high, adj_close, adj_volume]),
        false
    ) AS fits
FROM records
WHERE endpoint IN ('exchange_prices_v2', 'prices_v2')
