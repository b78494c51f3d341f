-- Quotes with null for NaN, their times as instants, and their trade day.
SELECT
    * REPLACE (
        if(isnan(open), NULL, open) AS open,
        if(isnan(low), NULL, low) AS low,
        if(isnan(high), NULL, high) AS high,
        if(isnan(last_price), NULL, last_price) AS last_price,
        if(isnan(close), NULL, close) AS close
    ),
    timezone('US/Eastern', try_strptime(trade_timestamp[:19], '%Y-%m-%dT%H:%M:%S')) AS trade_time,
    timezone('US/Eastern', try_strptime(server_timestamp[:19], '%Y-%m-%dT%H:%M:%S')) AS server_time,
    timezone('US/Eastern', trade_time)::DATE AS date
FROM quotes
