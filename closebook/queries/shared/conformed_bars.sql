-- The rows of feed_bars in the price table's types, what is wrong with each, and whether it fits that table.
SELECT
    * EXCLUDE (n_numbers),
    list_filter(
        [
            CASE WHEN secid IS NULL OR date IS NULL OR frequency IS NULL OR intraperiod IS NULL THEN 'missing_key' END,
            CASE WHEN length(secid) > 50 OR length(frequency) > 50 THEN 'too_long' END,
            CASE WHEN list_count([open, low, high, close, volume]) < n_numbers THEN 'overflow' END
        ],
        lambda reason: reason IS NOT NULL
    ) AS reasons,
    len(reasons) = 0 AND secid IN (SELECT secid FROM securities) AS fits
FROM (
    SELECT
        * REPLACE (
            try_cast(round(open, 6) AS DECIMAL(20, 6)) AS open,
            try_cast(round(low, 6) AS DECIMAL(20, 6)) AS low,
            try_cast(round(high, 6) AS DECIMAL(20, 6)) AS high,
            try_cast(round(close, 6) AS DECIMAL(20, 6)) AS close,
            try_cast(trunc(volume) AS BIGINT) AS volume
        ),
        list_count([b.open, b.low, b.high, b.close]) + coalesce(NOT isnan(b.volume), false)::INT AS n_numbers
    FROM feed_bars AS b
)
