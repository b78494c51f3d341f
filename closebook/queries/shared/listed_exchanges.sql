-- uses: records
-- The records of the vendor's exchange lists.
SELECT
    request_id, page_no, pos,
    record ->> 'id' AS excid,
    record ->> 'mic' AS mic,
    record ->> 'acronym' AS acronym,
    record ->> 'name' AS name,
    record ->> 'country' AS country,
    record ->> 'country_code' AS country_code,
    record ->> 'city' AS city,
    record ->> 'website' AS website,
    try_cast(record ->> 'first_stock_price_date' AS DATE) AS first_stock_price_date,
    try_cast(record ->> 'last_stock_price_date' AS DATE) AS last_stock_price_date
FROM records
WHERE endpoint = 'exchanges_v2'
