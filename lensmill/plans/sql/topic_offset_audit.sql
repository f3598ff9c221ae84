WITH steps AS (
    SELECT source_table, partition_id, msg_offset,
           msg_offset - lag(msg_offset) OVER in_order AS step,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER in_order AS pause,
           count(*) OVER (PARTITION BY source_table) AS of_table
    FROM (
        SELECT 'raw_messages' AS source_table, * FROM raw_messages
        UNION ALL
        SELECT 'job_messages', * FROM job_messages
    )
    WINDOW in_order AS (PARTITION BY source_table, partition_id ORDER BY msg_offset)
)
SELECT source_table, partition_id, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS holes, coalesce(sum(step - 1), 0)::BIGINT AS missing,
       max(pause) AS longest_pause_us, count(*) / max(of_table) AS share
FROM steps
GROUP BY source_table, partition_id
