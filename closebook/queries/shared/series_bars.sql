-- uses: whole_pages
-- The fixed-point bars in the answers of the time-series service.
SELECT
    request_id,
    CASE WHEN length(day) = 10 THEN try_cast(day AS DATE) END AS date,
    asked.identifier AS symbol,
    asked.series AS series,
    try_cast(trunc(try_cast(entry ->> '1. open' AS DECIMAL(33, 18)) * 10000) AS BIGINT) AS open,
    try_cast(trunc(try_cast(entry ->> '2. high' AS DECIMAL(33, 18)) * 10000) AS BIGINT) AS high,
    try_cast(trunc(try_cast(entry ->> '3. low' AS DECIMAL(33, 18)) * 10000) AS BIGINT) AS low,
    try_cast(trunc(try_cast(entry ->> '4. close' AS DECIMAL(33, 18)) * 10000) AS BIGINT) AS close,
    try_cast(trunc(try_cast(coalesce(entry ->> '5. volume', entry ->> '6. volume') AS DECIMAL(38, 18))) AS BIGINT)
        AS volume,
    try_cast(trunc(try_cast(entry ->> '5. adjusted close' AS DECIMAL(33, 18)) * 10000) AS BIGINT)
        AS adjusted_close,
    try_cast(trunc(try_cast(entry ->> '7. dividend amount' AS DECIMAL(33, 18)) * 10000) AS BIGINT)
        AS dividend_amount,
    try_cast(trunc(try_cast(entry ->> '8. split coefficient' AS DECIMAL(33, 18)) * 10000) AS BIGINT)
        AS split_coefficient
FROM (
    SELECT request_id, asked, unnest(json_keys(bars)) AS day, unnest(json_extract(bars, '$.*')) AS entry
    FROM (
        SELECT *, doc -> list_filter(json_keys(doc), lambda key: key <> 'Meta Data')[1] AS bars
        FROM whole_pages
        WHERE endpoint = 'time_series' AND list_contains(json_keys(doc), 'Meta Data')
    )
)
WHERE date IS NOT NULL
