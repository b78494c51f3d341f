-- uses: daily
SELECT secid, missing[1]::DATE AS gap_start, missing[-1]::DATE AS gap_end, len(missing)::INT AS n_weekdays
FROM (
    SELECT secid, list_filter(range(previous + 1, date, INTERVAL 1 DAY), lambda day: isodow(day) <= 5) AS missing
    FROM (SELECT *, lag(date) OVER (PARTITION BY secid ORDER BY date) AS previous FROM daily WHERE isodow(date) <= 5)
)
WHERE len(missing) > 0
