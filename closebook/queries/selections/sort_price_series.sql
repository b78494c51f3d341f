-- uses: daily
SELECT secid, date, open, close, high, low, volume FROM daily ORDER BY secid, date DESC
