-- uses: whole_pages
WITH
series AS (
    SELECT request_id, unnest(json_extract(doc, '$.Results.series[*]')) AS one
    FROM whole_pages
    WHERE endpoint = 'economic_series'
),
points AS (SELECT request_id, one ->> 'seriesID' AS series_id, unnest(one -> '$.data[*]') AS point FROM series)
SELECT
    request_id, series_id,
    point ->> 'year' AS year,
    point ->> 'periodName' AS month_name,
    CASE WHEN regexp_full_match(year, '\d{4}') AND regexp_full_match(point ->> 'period', 'M(0[1-9]|1[0-2])')
        THEN make_date(year::INT, (point ->> 'period')[2:]::INT, 1)
    END AS period,
    list_filter([try_cast(point ->> 'value' AS DOUBLE)], lambda number: isfinite(number))[1] AS value,
    NULL::VARCHAR AS footnotes
FROM points
