-- Each shift lists the distances at which weekdays lie and takes the nth.
SELECT
    bar_id,
    date + list_filter(days, lambda n: isodow(date + n) <= 5)[1] AS date_plus_1,
    date - list_filter(days, lambda n: isodow(date - n) <= 5)[12] AS date_minus_12,
    received + list_filter([0, 1, 2], lambda n: isodow(received + n) <= 5)[1] AS received_plus_0,
    received + list_filter(days, lambda n: isodow(received + n) <= 5)[1] AS received_plus_1,
    received - list_filter(days, lambda n: isodow(received - n) <= 5)[1] AS received_minus_1,
    received_at + to_hours(24 * list_filter(days, lambda n: isodow(received + n) <= 5)[7]) AS received_at_plus_7
FROM (SELECT *, timezone('UTC', received_at)::DATE AS received, range(1, 22)::INT[] AS days FROM feed_bars)
