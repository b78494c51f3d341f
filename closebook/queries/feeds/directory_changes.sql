-- uses: directory
WITH
days AS (
    SELECT listing, symbol, timezone('UTC', update_dt)::DATE AS day, min(name) AS name
    FROM directory
    WHERE symbol IS NOT NULL
    GROUP BY ALL
),
earliest AS (FROM days QUALIFY day = min(day) OVER (PARTITION BY listing)),
latest AS (FROM days QUALIFY day = max(day) OVER (PARTITION BY listing))
SELECT
    listing, symbol,
    CASE WHEN earliest.day IS NULL THEN 'added' WHEN latest.day IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    earliest.name AS old_name,
    latest.name AS new_name
FROM earliest FULL JOIN latest USING (listing, symbol)
WHERE change <> 'renamed' OR old_name IS DISTINCT FROM new_name
