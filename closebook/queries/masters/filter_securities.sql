SELECT secid, ticker, name, code, listing_exchange_mic
FROM securities
WHERE currency = 'USD' AND active AND NOT delisted
    AND listing_exchange_mic IN (SELECT mic FROM exchanges WHERE country_code = 'XA')
