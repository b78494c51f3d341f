-- uses: listed_securities
WITH winners AS (
    SELECT * EXCLUDE (request_id, page_no, pos), 'listed' AS origin
    FROM listed_securities
    WHERE secid IS NOT NULL
        AND coalesce(length(name), 0) <= 250
        AND coalesce(length(COLUMNS(* EXCLUDE (request_id, page_no, pos, name))), 0) <= 100
    QUALIFY row_number() OVER (PARTITION BY secid ORDER BY request_id DESC, page_no, pos) = 1
)
SELECT * FROM winners
UNION ALL
SELECT
    secid, ticker, company_id, figi, composite_figi, composite_ticker, name, currency, share_class_figi, code, 'kept'
FROM securities ANTI JOIN winners USING (secid)
WHERE secid IN (SELECT secid FROM security_prices UNION SELECT secid FROM prices_log)
