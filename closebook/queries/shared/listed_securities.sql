-- uses: records
-- The records of the vendor's security lists.
SELECT
    request_id, page_no, pos,
    record ->> 'id' AS secid,
    record ->> 'ticker' AS ticker,
    record ->> 'company_id' AS company_id,
    record ->> 'figi' AS figi,
    record ->> 'composite_figi' AS composite_figi,
    record ->> 'composite_ticker' AS composite_ticker,
    record ->> 'name' AS name,
    record ->> 'currency' AS currency,
    record ->> 'share_class_figi' AS share_class_figi,
    record ->> 'code' AS code
FROM records
WHERE endpoint = 'securities_v2'
