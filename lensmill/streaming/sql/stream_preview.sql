SELECT interval_start,
       row_number() OVER (PARTITION BY interval_start ORDER BY arrived_at, partition_id, msg_offset) AS place,
       partition_id, msg_offset, payload, count(*) OVER (PARTITION BY interval_start) > 10 AS has_more
FROM (
    SELECT *, make_timestamp(floor(epoch_us(arrived_at) / 120e6)::BIGINT * 120000000) AS interval_start
    FROM job_messages
)
QUALIFY place <= 10
