-- uses: nightly_found
SELECT
    request_id, page_no::BIGINT AS page_no, pos::BIGINT AS pos,
    secid, date, frequency, intraperiod, close, route, fits
FROM nightly_found
