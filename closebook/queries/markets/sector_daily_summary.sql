-- uses: index_members, active_tickers, daily
WITH members AS (
    SELECT DISTINCT index_name, symbol, sector
    FROM index_members
    QUALIFY request_id = max(request_id) OVER (PARTITION BY index_name)
)
SELECT
    index_name, sector, date,
    count(*) AS n_members, avg(close::DOUBLE / open::DOUBLE) AS mean_ratio, sum(volume)::BIGINT AS volume
FROM members JOIN active_tickers USING (symbol) JOIN daily USING (secid)
WHERE index_name IS NOT NULL AND sector IS NOT NULL AND open > 0 AND close > 0
GROUP BY ALL
