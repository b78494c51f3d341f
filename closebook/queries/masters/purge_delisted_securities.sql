SELECT *, n_bars = 0 AND NOT has_mark AS deleted
FROM (
    SELECT
        secid,
        (SELECT count(*) FROM security_prices AS p WHERE p.secid = s.secid) AS n_bars,
        secid IN (SELECT secid FROM prices_log) AS has_mark
    FROM securities AS s
    WHERE delisted
)
