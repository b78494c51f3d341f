-- uses: daily
SELECT secid, date, open, close, high, low, volume
FROM daily
WHERE date BETWEEN DATE '2024-09-03' AND DATE '2024-10-31' AND secid IN (SELECT secid FROM securities WHERE etf)
