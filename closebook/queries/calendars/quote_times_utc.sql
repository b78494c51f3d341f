-- uses: timed_quotes
SELECT DISTINCT ON (quote_id)
    quote_id, trade_time, server_time,
    timezone('UTC', trade_time)::DATE AS utc_date,
    timezone('US/Pacific', trade_time) AS pacific_time,
    (epoch(server_time) - epoch(trade_time))::BIGINT AS delay_seconds
FROM timed_quotes
