SELECT symbol, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM quotes
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY n_rows * 500 >= n_total
