SELECT table_name, secid, count(*) AS n_rows
FROM (
    SELECT 'security_prices' AS table_name, secid FROM security_prices
    UNION ALL SELECT 'prices_log', secid FROM prices_log
    UNION ALL SELECT 'feed_bars', secid FROM feed_bars
    UNION ALL SELECT 'price_patches', secid FROM price_patches
) ANTI JOIN securities USING (secid)
WHERE secid IS NOT NULL
GROUP BY ALL
