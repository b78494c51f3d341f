SELECT
    secid, date, frequency, intraperiod,
    list_filter(
        [
            CASE WHEN isodow(date) > 5 THEN 'weekend' END,
            CASE WHEN close IS NULL THEN 'no_close' END,
            CASE WHEN open <= 0 OR low <= 0 OR high <= 0 OR close <= 0 THEN 'not_positive' END,
            CASE WHEN low > high THEN 'low_above_high' END,
            CASE WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END
        ],
        lambda problem: problem IS NOT NULL
    ) AS problems
FROM security_prices
WHERE len(problems) > 0
