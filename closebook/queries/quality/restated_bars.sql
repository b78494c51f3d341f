-- uses: latest_feed_bars
SELECT
    secid, date, frequency, intraperiod, bar_id,
    list_filter(
        [
            CASE WHEN latest.open IS DISTINCT FROM p.open THEN 'open' END,
            CASE WHEN latest.low IS DISTINCT FROM p.low THEN 'low' END,
            CASE WHEN latest.high IS DISTINCT FROM p.high THEN 'high' END,
            CASE WHEN latest.close IS DISTINCT FROM p.close THEN 'close' END,
            CASE WHEN latest.volume IS DISTINCT FROM p.volume THEN 'volume' END
        ],
        lambda name: name IS NOT NULL
    ) AS changed,
    p.close AS stored_close,
    latest.close AS new_close
FROM latest_feed_bars AS latest JOIN security_prices AS p USING (secid, date, frequency, intraperiod)
WHERE len(changed) > 0
