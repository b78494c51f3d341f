-- uses: response_bars, windows
-- The bars that the nightly load finds inside its windows.
SELECT response_bars.*, route
FROM response_bars JOIN windows USING (secid)
WHERE date BETWEEN start_date AND end_date AND CASE route
    WHEN 'snapshot' THEN endpoint = 'exchange_prices_v2' AND asked.identifier = 'USCOMP'
    WHEN 'range' THEN endpoint = 'prices_v2' AND asked.frequency = 'daily'
END
