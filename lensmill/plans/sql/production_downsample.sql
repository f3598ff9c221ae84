SELECT width_minutes, make_timestamp(ts_us - (ts_us % width_us + width_us) % width_us) AS bucket_start, lab,
       sum(amount)::BIGINT AS production, count(*) AS points
FROM (
    SELECT *, width_minutes * 60000000::BIGINT AS width_us
    FROM (SELECT *, unnest([5, 10, 60, 1440]) AS width_minutes FROM produced)
)
GROUP BY ALL
