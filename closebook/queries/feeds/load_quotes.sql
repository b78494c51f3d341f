-- uses: whole_pages
SELECT
    request_id, pos,
    record ->> 'symbol' AS symbol,
    timezone('US/Eastern', try_strptime((record ->> 'tradeTimestamp')[:19], '%Y-%m-%dT%H:%M:%S')) AS trade_time,
    record ->> 'name' AS name,
    record ->> 'exchange' AS exchange,
    record ->> 'mode' AS mode,
    record ->> 'dayCode' AS day_code,
    record ->> 'flag' AS flag,
    record ->> 'unitCode' AS unit_code,
    nullif(try_cast(record ->> 'open' AS DOUBLE), 'NaN'::DOUBLE) AS open,
    nullif(try_cast(record ->> 'low' AS DOUBLE), 'NaN'::DOUBLE) AS low,
    nullif(try_cast(record ->> 'high' AS DOUBLE), 'NaN'::DOUBLE) AS high,
    nullif(try_cast(record ->> 'lastPrice' AS DOUBLE), 'NaN'::DOUBLE) AS last_price,
    nullif(try_cast(record ->> 'close' AS DOUBLE), 'NaN'::DOUBLE) AS close,
    nullif(try_cast(record ->> 'percentChange' AS DOUBLE), 'NaN'::DOUBLE) AS percent_change,
    nullif(try_cast(record ->> 'netChange' AS DOUBLE), 'NaN'::DOUBLE) AS net_change,
    try_cast(trunc(try_cast(record ->> 'volume' AS DECIMAL(38, 18))) AS BIGINT) AS volume,
    timezone('US/Eastern', try_strptime((record ->> 'serverTimestamp')[:19], '%Y-%m-%dT%H:%M:%S')) AS server_time
FROM (
    SELECT request_id, unnest(results) AS record, (generate_subscripts(results, 1) - 1)::INT AS pos
    FROM (SELECT request_id, doc -> '$.results[*]' AS results FROM whole_pages WHERE endpoint = 'quotes')
)
