WITH raw AS (
    SELECT CASE WHEN json_valid(payload) THEN payload::JSON END AS message,
           CASE WHEN json_type(message, '$.lab_id') = 'VARCHAR' THEN message ->> '$.lab_id' END AS lab,
           CASE WHEN json_type(message, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(message ->> '$.timestamp' AS BIGINT) END AS ts_ms
    FROM raw_messages
),
checked AS (
    SELECT 'raw_messages' AS source_table, lab,
           CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (ts_ms BETWEEN 0 AND 9000000000000) IS NOT TRUE THEN 'bad_timestamp'
                WHEN regexp_matches(lab, '[\r\n]') IS NOT FALSE THEN 'bad_lab'
                WHEN regexp_full_match(message ->> '$.data', '0x[0-9A-Fa-f]{18,}') IS NOT TRUE THEN 'bad_data'
                ELSE 'ok' END AS reason
    FROM raw
    UNION ALL
    SELECT CASE origin WHEN 'message' THEN 'job_messages' ELSE 'landing_lines' END, lab, status FROM job_texts
)
SELECT source_table, lab, reason, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table, lab) AS share
FROM checked
GROUP BY source_table, lab, reason
QUALIFY reason <> 'ok'
