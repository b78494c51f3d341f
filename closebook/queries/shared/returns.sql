-- uses: daily
-- The daily bars with a positive adjusted close, and the return since the one before.
SELECT *, adj_close::DOUBLE / lag(adj_close::DOUBLE) OVER (PARTITION BY secid ORDER BY date) - 1 AS own
FROM daily
WHERE adj_close > 0
