SELECT bar_id, p.secid IS NOT NULL AS is_stored, p.secid IS NULL AS is_missing
FROM feed_bars LEFT JOIN security_prices AS p USING (secid, date, frequency, intraperiod)
