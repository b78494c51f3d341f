-- uses: daily
SELECT
    listing_exchange_mic AS mic, date,
    (SELECT first(e.name ORDER BY excid) FROM exchanges AS e WHERE e.mic = listing_exchange_mic) AS exchange_name,
    count(*) AS n_securities,
    count(*) FILTER (close > open) AS n_up,
    count(*) FILTER (close < open) AS n_down,
    sum(volume)::BIGINT AS volume,
    sum(close * volume)::DECIMAL(38, 6) AS turnover
FROM daily JOIN securities USING (secid)
WHERE listing_exchange_mic IS NOT NULL
GROUP BY listing_exchange_mic, date
