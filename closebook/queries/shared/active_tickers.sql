-- The active security that each symbol stands for.
SELECT ticker AS symbol, min(secid) AS secid FROM securities WHERE active GROUP BY ticker
