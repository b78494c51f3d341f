SELECT
    secid,
    CASE
        WHEN max_date IS NULL THEN 'no_mark'
        WHEN stored_max IS NULL THEN 'no_bars'
        WHEN max_date > stored_max THEN 'ahead'
        WHEN max_date < stored_max THEN 'behind'
        WHEN min_date <> stored_min THEN 'wrong_start'
    END AS finding,
    min_date AS log_min, max_date AS log_max, stored_min, stored_max
FROM prices_log
FULL JOIN (
    SELECT secid, min(date) AS stored_min, max(date) AS stored_max FROM security_prices GROUP BY secid
) USING (secid)
WHERE finding IS NOT NULL
