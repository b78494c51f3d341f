-- uses: records
SELECT
    record ->> 'ticker' AS symbol,
    asked.identifier AS exchsym,
    CASE WHEN length(record ->> 'date') = 10 THEN try_cast(record ->> 'date' AS DATE) END AS date,
    nullif(try_cast(record ->> 'open' AS DOUBLE), 'NaN'::DOUBLE) AS open,
    nullif(try_cast(record ->> 'low' AS DOUBLE), 'NaN'::DOUBLE) AS low,
    nullif(try_cast(record ->> 'high' AS DOUBLE), 'NaN'::DOUBLE) AS high,
    nullif(try_cast(record ->> 'close' AS DOUBLE), 'NaN'::DOUBLE) AS close,
    try_cast(trunc(try_cast(record ->> 'volume' AS DECIMAL(38, 18))) AS BIGINT) AS volume,
    nullif(try_cast(record ->> 'adj_open' AS DOUBLE), 'NaN'::DOUBLE) AS adj_open,
    nullif(try_cast(record ->> 'adj_low' AS DOUBLE), 'NaN'::DOUBLE) AS adj_low,
    nullif(try_cast(record ->> 'adj_high' AS DOUBLE), 'NaN'::DOUBLE) AS adj_high,
    nullif(try_cast(record ->> 'adj_close' AS DOUBLE), 'NaN'::DOUBLE) AS adj_close,
    nullif(try_cast(record ->> 'adj_volume' AS DOUBLE), 'NaN'::DOUBLE) AS adj_volume,
    nullif(try_cast(record ->> 'adj_factor' AS DOUBLE), 'NaN'::DOUBLE) AS adj_factor,
    nullif(try_cast(record ->> 'split_ratio' AS DOUBLE), 'NaN'::DOUBLE) AS split_ratio,
    nullif(try_cast(record ->> 'ex_dividend' AS DOUBLE), 'NaN'::DOUBLE) AS ex_dividend
FROM records
WHERE endpoint = 'exchange_prices_v1' AND symbol IS NOT NULL AND exchsym IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, exchsym, date ORDER BY request_id, page_no, pos) = 1
