-- uses: new_feed_bars
SELECT secid, min(date) AS min_date, max(date) AS max_date, count(*) FILTER (is_new) AS n_inserted
FROM (
    SELECT secid, date, true AS is_new FROM new_feed_bars
    UNION ALL
    SELECT secid, unnest([min_date, max_date]), false FROM prices_log
    UNION ALL
    SELECT secid, date, false
    FROM security_prices SEMI JOIN new_feed_bars USING (secid) ANTI JOIN prices_log USING (secid)
)
GROUP BY secid
