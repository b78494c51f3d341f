-- The stored daily bars.
SELECT * FROM security_prices WHERE frequency = 'daily' AND NOT intraperiod
