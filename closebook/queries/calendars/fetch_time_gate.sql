SELECT
    payload_id,
    timezone('US/Eastern', fetched_at) AS local_time,
    local_time::DATE AS local_date,
    isodow(local_date) <= 5 AS is_business_day,
    local_date - CASE isodow(local_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS last_business_day,
    is_business_day AND (
        (local_time::TIME >= TIME '17:00:00' AND local_time::TIME < TIME '23:59:59')
        OR (local_time::TIME >= TIME '00:00:01' AND local_time::TIME < TIME '05:00:00')
    ) AS after_hours
FROM raw_payloads
