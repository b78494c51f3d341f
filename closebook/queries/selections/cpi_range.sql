-- uses: cpi_readings
SELECT series_id, year, period, month, last(value ORDER BY point_id) AS value, count(*) AS n_releases
FROM cpi_readings
WHERE year BETWEEN 2015 AND 2024
GROUP BY ALL
