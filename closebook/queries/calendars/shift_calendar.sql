SELECT
    bar_id,
    date - 18250 AS back_50_years,
    date + 90 AS ahead_1_quarter,
    date - 30 AS back_1_month,
    date + 14 AS ahead_2_weeks,
    date - 1 AS back_36_hours,
    received_at + to_hours(720) AS received_ahead_1_month,
    received_at - to_hours(72) AS received_back_3_days,
    received_at - to_minutes(90) AS received_back_90_minutes,
    received_at + to_seconds(45) AS received_ahead_45_seconds
FROM feed_bars
