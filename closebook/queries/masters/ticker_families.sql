WITH RECURSIVE
borne AS (SELECT secid, unnest(list_concat([ticker], alternate_tickers, previous_tickers)) AS symbol FROM securities),
links AS (SELECT DISTINCT a.secid, b.secid AS other FROM borne AS a JOIN borne AS b USING (symbol) WHERE symbol <> ''),
reached(origin, secid) AS (
    SELECT secid, secid FROM securities
    UNION
    SELECT origin, other FROM reached JOIN links USING (secid)
)
SELECT origin AS secid, min(secid) AS family_id, count(*) AS family_size FROM reached GROUP BY origin
