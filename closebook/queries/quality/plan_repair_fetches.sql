-- uses: marked_days
WITH RECURSIVE
holes AS (
    SELECT
        secid, row_number() OVER (PARTITION BY secid ORDER BY bars_so_far) AS hole,
        min(date) AS opens, max(date) AS closes, min(number) AS first, max(number) AS last
    FROM marked_days
    WHERE missing
    GROUP BY secid, bars_so_far
),
planned AS (
    SELECT *, first AS fetch_start FROM holes WHERE hole = 1
    UNION ALL
    SELECT h.*, if(
        (h.last - p.fetch_start) // 1000 <= (p.last - p.fetch_start) // 1000 + (h.last - h.first) // 1000,
        p.fetch_start, h.first
    )
    FROM planned p JOIN holes h ON h.secid = p.secid AND h.hole = p.hole + 1
)
SELECT
    secid, min(opens) AS start_date, max(closes) AS end_date,
    count(*) AS n_holes, sum(last - first + 1)::BIGINT AS n_missing
FROM planned
GROUP BY secid, fetch_start
