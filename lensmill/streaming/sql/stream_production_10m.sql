SELECT make_timestamp(ten_minutes_us) AS bucket_start, lab, sum(amount)::BIGINT AS production
FROM produced
GROUP BY ALL
