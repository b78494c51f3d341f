-- uses: records
SELECT
    request_id,
    record ->> 'mic' AS mic,
    record ->> 'symbol' AS symbol,
    record ->> 'institution_name' AS institution_name,
    record ->> 'acronym' AS acronym,
    record ->> 'country' AS country,
    record ->> 'country_code' AS country_code,
    record ->> 'city' AS city,
    record ->> 'website' AS website
FROM records
WHERE endpoint = 'exchanges_v1'
