SELECT *
FROM security_prices
WHERE (secid = 'sec_000000' AND frequency = 'daily')
    OR (date IN (DATE '2024-10-31', DATE '2024-11-01') AND NOT intraperiod)
    OR close IS NULL
