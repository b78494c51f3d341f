SELECT
    secid, min(date) AS min_date, max(date) AS max_date,
    NULL::TIMESTAMPTZ AS update_dt, NULL::TIMESTAMPTZ AS check_dt
FROM security_prices
GROUP BY secid
