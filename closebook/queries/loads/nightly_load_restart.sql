-- uses: nightly_marks
SELECT
    secid, coalesce(n_bars, 0) AS n_bars, min_date, max_date, update_dt, check_dt,
    1::BIGINT AS audit_rows,
    (SELECT count(*) FROM nightly_inserted) AS num_insert_records
FROM securities
LEFT JOIN nightly_marks USING (secid)
LEFT JOIN (
    SELECT secid, count(*) AS n_bars FROM (FROM security_prices UNION ALL FROM nightly_inserted) GROUP BY secid
) USING (secid)
