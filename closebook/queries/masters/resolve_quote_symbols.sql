WITH
quoted AS (SELECT symbol, count(DISTINCT quote_id) AS n_quotes FROM quotes WHERE symbol IS NOT NULL GROUP BY symbol),
borne AS (
    SELECT secid, active, ticker AS value, 'ticker' AS way, 1 AS preference FROM securities
    UNION ALL SELECT secid, active, unnest(alternate_tickers), 'alternate', 2 FROM securities
    UNION ALL SELECT secid, active, unnest(previous_tickers), 'previous', 3 FROM securities
)
SELECT symbol, secid, coalesce(way, 'none') AS matched_by, n_quotes
FROM quoted LEFT JOIN borne ON value = regexp_replace(symbol, '^\s+|\s+$', '', 'g')
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY preference, active IS NOT TRUE, secid) = 1
