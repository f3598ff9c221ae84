SELECT make_timestamp(ten_minutes_us) AS bucket_start, lab,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::BIGINT AS production,
       coalesce(sum(amount) FILTER (is_late), 0)::BIGINT AS late_production,
       count(*) FILTER (is_late) AS late_points,
       bool_and(now_us > closing_us) AS is_closed
FROM (
    SELECT *, ten_minutes_us + 600000000 + 7200000000 AS closing_us, epoch_us(received_at) > closing_us AS is_late
    FROM produced
)
GROUP BY ten_minutes_us, lab
