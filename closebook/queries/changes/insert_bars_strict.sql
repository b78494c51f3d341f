-- uses: conformed_bars
WITH
judged AS (
    SELECT
        secid, fits,
        fits AND p.secid IS NOT NULL AS is_stored,
        fits AND row_number() OVER (PARTITION BY secid, date, frequency, intraperiod, fits ORDER BY bar_id) > 1
            AS is_repeat
    FROM conformed_bars LEFT JOIN security_prices AS p USING (secid, date, frequency, intraperiod)
),
batches AS (
    SELECT
        secid,
        count(*) AS n_rows,
        count(*) FILTER (NOT fits) AS n_unfit,
        count(*) FILTER (is_stored) AS n_stored,
        count(*) FILTER (is_repeat) AS n_repeated,
        n_unfit + n_stored + n_repeated = 0 AS accepted
    FROM judged
    GROUP BY secid
)
SELECT *, if(accepted, n_rows, 0) + (SELECT count(*) FROM security_prices AS p WHERE p.secid = b.secid) AS n_after
FROM batches AS b
