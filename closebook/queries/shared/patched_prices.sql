-- The stored bars after all patches, with the last patch that matched each.
SELECT
    p.* REPLACE (
        if(net.open IS NULL, p.open, net.open[1]) AS open,
        if(net.low IS NULL, p.low, net.low[1]) AS low,
        if(net.high IS NULL, p.high, net.high[1]) AS high,
        if(net.close IS NULL, p.close, net.close[1]) AS close,
        if(net.volume IS NULL, p.volume, net.volume[1]) AS volume,
        if(net.adj_close IS NULL, p.adj_close, net.adj_close[1]) AS adj_close
    ),
    last_patch_id
FROM security_prices AS p
LEFT JOIN (
    SELECT
        secid, date, frequency, intraperiod,
        arg_max([open], patch_id) FILTER (list_contains(set_columns, 'open')) AS open,
        arg_max([low], patch_id) FILTER (list_contains(set_columns, 'low')) AS low,
        arg_max([high], patch_id) FILTER (list_contains(set_columns, 'high')) AS high,
        arg_max([close], patch_id) FILTER (list_contains(set_columns, 'close')) AS close,
        arg_max([volume], patch_id) FILTER (list_contains(set_columns, 'volume')) AS volume,
        arg_max([adj_close], patch_id) FILTER (list_contains(set_columns, 'adj_close')) AS adj_close,
        max(patch_id) AS last_patch_id
    FROM price_patches
    GROUP BY ALL
) AS net USING (secid, date, frequency, intraperiod)
