-- The records of both topics that are JSON objects with a lab and an integer time.
WITH records AS (
    SELECT true AS is_raw, * FROM raw_messages
    UNION ALL
    SELECT false, * FROM job_messages
),
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM records
)
SELECT is_raw, partition_id, msg_offset, arrived_at,
       message ->> '$.lab_id' AS lab_id,
       try_cast(message ->> '$.timestamp' AS BIGINT) AS ts_ms,
       message ->> '$.data' AS data
FROM parsed
WHERE json_type(message, '$.lab_id') = 'VARCHAR'
  AND json_type(message, '$.timestamp') IN ('BIGINT', 'UBIGINT')
  AND ts_ms IS NOT NULL
