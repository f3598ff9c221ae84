-- The complete points of the production series; ts_us is their time cut down to whole microseconds.
SELECT lab_id AS lab, ts_ns, amount, received_at, now_us,
       ts_ns // 1000 - (ts_ns % 1000 < 0)::BIGINT AS ts_us,
       ts_us - (ts_us % 600000000 + 600000000) % 600000000 AS ten_minutes_us,
       ts_us - (ts_us % 3600000000 + 3600000000) % 3600000000 AS hour_us,
       now_us::HUGEINT * 1000 - ts_ns AS age_ns
FROM (SELECT *, epoch_us(max(received_at) OVER ()) AS now_us FROM production_points)
WHERE series = 'total_production' AND lab_id IS NOT NULL AND ts_ns IS NOT NULL AND amount IS NOT NULL
