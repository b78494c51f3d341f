-- uses: marked_days, response_bars, history_lines, active_tickers
WITH
vendor AS (
    SELECT secid, date, 'vendor' AS source, open, low, high, close, volume, adj_close
    FROM response_bars
    WHERE endpoint = 'prices_v2' AND fits AND frequency = 'daily' AND NOT intraperiod
    QUALIFY row_number() OVER (PARTITION BY secid, date ORDER BY request_id, page_no, pos) = 1
),
history AS (
    SELECT
        secid, date, 'history',
        (open::DECIMAL(19, 0) * 0.0001)::DECIMAL(20, 6), (low::DECIMAL(19, 0) * 0.0001)::DECIMAL(20, 6),
        (high::DECIMAL(19, 0) * 0.0001)::DECIMAL(20, 6), (close::DECIMAL(19, 0) * 0.0001)::DECIMAL(20, 6),
        volume, (adjusted_close::DECIMAL(19, 0) * 0.0001)::DECIMAL(38, 20)
    FROM history_lines JOIN history_files USING (path) JOIN active_tickers USING (symbol)
    ANTI JOIN vendor USING (secid, date)
    WHERE valid AND length(secid) <= 50 AND greatest(0, abs(open), abs(low), abs(high), abs(close)) < 1000000000000000000
    QUALIFY row_number() OVER (PARTITION BY secid, date ORDER BY modified_at DESC, path, line_no) = 1
)
SELECT secid, date, coalesce(source, 'none') AS source, open, low, high, close, volume, adj_close
FROM marked_days LEFT JOIN (FROM vendor UNION ALL FROM history) USING (secid, date)
WHERE missing
