SELECT secid, date, frequency, intraperiod, ticker, name, p.* EXCLUDE (secid, date, frequency, intraperiod)
FROM security_prices AS p LEFT JOIN securities USING (secid)
