-- uses: daily
WITH
actions AS (
    SELECT secid, date, if(split_ratio > 0, split_ratio, 1)::DOUBLE AS ratio, if(ex_dividend > 0, ex_dividend, 0) AS cash
    FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY secid, date ORDER BY action_id DESC) = 1
),
weighed AS (
    SELECT a.secid, a.date, ratio, ratio * (1 + cash::DOUBLE / arg_min(d.close, d.date)::DOUBLE) AS weight
    FROM actions a JOIN daily d ON d.secid = a.secid AND d.date >= a.date AND d.close > 0
    GROUP BY a.secid, a.date, ratio, cash
)
SELECT
    d.secid, d.date, 1 / coalesce(product(weight), 1) AS adj_factor,
    open * adj_factor AS adj_open, low * adj_factor AS adj_low, high * adj_factor AS adj_high,
    close * adj_factor AS adj_close, volume * coalesce(product(ratio), 1) AS adj_volume
FROM daily d LEFT JOIN weighed w ON w.secid = d.secid AND w.date > d.date
GROUP BY d.secid, d.date, open, low, high, close, volume
