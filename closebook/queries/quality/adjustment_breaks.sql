-- uses: daily
WITH steps AS (
    SELECT
        secid, date,
        factor / lag(factor) OVER series AS step,
        adj_close::DOUBLE / lag(adj_close::DOUBLE) OVER series AS adjusted_return,
        row_number() OVER series AS place,
        count(*) OVER (PARTITION BY secid) AS n_bars
    FROM (SELECT *, adj_close::DOUBLE / close::DOUBLE AS factor FROM daily WHERE close > 0 AND adj_close > 0)
    WINDOW series AS (PARTITION BY secid ORDER BY date)
    QUALIFY abs(step - 1) > 0.001
)
SELECT secid, date, step, adjusted_return, CASE
    WHEN abs(step * lag(step) OVER breaks - 1) <= 0.001 AND place - lag(place) OVER breaks <= 3
        OR abs(step * lead(step) OVER breaks - 1) <= 0.001 AND lead(place) OVER breaks - place <= 3
        OR place IN (2, n_bars) AND greatest(step, 1 / step) BETWEEN 99 AND 101 THEN 'bad_print'
    WHEN greatest(step, 1 / step) >= 1.19 AND abs(ln(adjusted_return)) < abs(ln(adjusted_return / step)) THEN 'split'
    WHEN step BETWEEN 1 AND 1.19 THEN 'dividend'
    ELSE 'seam'
END AS kind
FROM steps
WINDOW breaks AS (PARTITION BY secid ORDER BY date)
