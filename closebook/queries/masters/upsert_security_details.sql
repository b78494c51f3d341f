-- uses: security_details
WITH winners AS (
    SELECT * EXCLUDE (request_id)
    FROM security_details
    WHERE secid IS NOT NULL AND coalesce(length(name), 0) <= 250 AND 100 >= list_max(list_transform(
        list_concat(
            [secid, company_id, type, code, share_class, currency, ticker, exchange_ticker, composite_ticker],
            [figi, cik, composite_figi, share_class_figi, figi_uniqueid, listing_exchange_mic],
            alternate_tickers,
            previous_tickers
        ),
        lambda text: length(text)
    ))
    QUALIFY row_number() OVER (PARTITION BY secid ORDER BY request_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM securities ANTI JOIN winners USING (secid)
