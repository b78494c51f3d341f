-- uses: latest_feed_bars
SELECT latest.* EXCLUDE (bar_id), if(p.secid IS NULL, 'inserted', 'updated') AS action
FROM latest_feed_bars AS latest LEFT JOIN security_prices AS p USING (secid, date, frequency, intraperiod)
UNION ALL
SELECT *, 'kept' FROM security_prices ANTI JOIN latest_feed_bars USING (secid, date, frequency, intraperiod)
