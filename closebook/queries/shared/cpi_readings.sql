-- Price-index observations with four-digit years, their month, and their value as a finite number.
SELECT
    point_id, series_id, year::INT AS year, period,
    CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN make_date(year::INT, period[2:]::INT, 1) END AS month,
    list_filter([try_cast(value AS DOUBLE)], lambda number: isfinite(number))[1] AS value
FROM cpi_points
WHERE regexp_full_match(year, '\d{4}') AND period IS NOT NULL
