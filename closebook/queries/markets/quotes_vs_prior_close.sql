-- uses: timed_quotes, active_tickers, daily
SELECT
    quote_id, q.secid, p.date AS prior_date, p.close AS prior_close,
    CASE WHEN isfinite(last_price) THEN last_price / p.close::DOUBLE END AS price_ratio
FROM (
    SELECT DISTINCT quote_id, secid, date, last_price
    FROM timed_quotes JOIN active_tickers USING (symbol)
    WHERE trade_time IS NOT NULL
) AS q
ASOF LEFT JOIN (FROM daily WHERE close > 0) AS p ON q.secid = p.secid AND q.date > p.date
