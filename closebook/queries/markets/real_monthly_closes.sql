-- uses: daily, cpi_readings
WITH
levels AS (
    SELECT month AS cpi_month, arg_max(value, point_id) AS level
    FROM cpi_readings
    WHERE series_id = 'PXALL0000' AND month IS NOT NULL AND value > 0
    GROUP BY month
),
closes AS (
    SELECT secid, date_trunc('month', date)::DATE AS month, date, adj_close
    FROM daily
    WHERE adj_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY secid, month ORDER BY date DESC) = 1
)
SELECT closes.*, cpi_month, adj_close::DOUBLE * (SELECT arg_max(level, cpi_month) FROM levels) / level AS real_close
FROM closes ASOF LEFT JOIN levels ON month >= cpi_month
