-- uses: daily, history_lines, timed_quotes
SELECT
    'stored' AS source, ticker AS symbol, date,
    open::DOUBLE AS open, close::DOUBLE AS close, high::DOUBLE AS high, low::DOUBLE AS low, volume,
    adj_close::DOUBLE AS adjusted_close
FROM daily LEFT JOIN securities USING (secid)
UNION ALL
SELECT 'history', symbol, date, open / 1e4, close / 1e4, high / 1e4, low / 1e4, volume, adjusted_close / 1e4
FROM history_lines
WHERE valid
UNION ALL
SELECT 'quote', symbol, date, open, close, high, low, volume, NULL FROM timed_quotes WHERE mode = 'd'
