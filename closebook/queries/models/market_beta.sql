-- uses: returns
SELECT secid, count(*) AS n_returns, regr_slope(own, market) AS beta, regr_intercept(own, market) AS alpha
FROM (SELECT secid, own, avg(own) OVER (PARTITION BY date) AS market FROM returns WHERE own IS NOT NULL)
GROUP BY secid
HAVING n_returns >= 20 AND min(market) < max(market)
