-- uses: nightly_inserted
-- The marks after the nightly load.
WITH
found AS (SELECT secid, min(date) AS found_min, max(date) AS found_max FROM nightly_found GROUP BY secid),
inserted AS (SELECT secid, max(date) AS inserted_max FROM nightly_inserted GROUP BY secid),
stored AS (
    SELECT secid, min(date) AS stored_min, max(date) AS stored_max
    FROM (FROM security_prices UNION ALL FROM nightly_inserted)
    GROUP BY secid
),
looked_at AS (
    SELECT secid FROM found
    UNION SELECT secid FROM windows WHERE route = 'skip'
    UNION (
        SELECT secid FROM windows WHERE route = 'range'
        EXCEPT SELECT asked.identifier FROM whole_pages WHERE endpoint = 'prices_v2' AND asked.frequency = 'daily'
    )
)
SELECT
    secid,
    min_date,
    coalesce(inserted_max, max_date) AS max_date,
    if(inserted_max IS NULL, update_dt, TIMESTAMPTZ '2024-11-05 01:30:00+00') AS update_dt,
    if(secid IN (FROM looked_at), TIMESTAMPTZ '2024-11-05 01:30:00+00', check_dt) AS check_dt
FROM prices_log LEFT JOIN inserted USING (secid)
UNION ALL
SELECT
    secid,
    coalesce(stored_min, found_min),
    coalesce(stored_max, found_max),
    if(inserted_max IS NULL, NULL, TIMESTAMPTZ '2024-11-05 01:30:00+00'),
    TIMESTAMPTZ '2024-11-05 01:30:00+00'
FROM found LEFT JOIN inserted USING (secid) LEFT JOIN stored USING (secid) ANTI JOIN prices_log USING (secid)
