SELECT 'coarse' AS filter_name, secid, date, close
FROM security_prices
WHERE secid = 'sec_000000' AND frequency IN ('weekly', 'monthly')
UNION ALL
SELECT 'no_volume', secid, date, close FROM security_prices WHERE volume IS NULL AND NOT intraperiod
UNION ALL
SELECT 'everything', secid, date, close FROM security_prices
