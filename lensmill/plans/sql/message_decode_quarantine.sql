WITH typed AS (
    SELECT partition_id, msg_offset,
           CASE WHEN json_type(job, '$.timestamp') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(written, '\d+')
                    THEN try_cast(written AS BIGINT)
                WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN floor(epoch_us(try_cast(written AS TIMESTAMPTZ)) / 1000)::BIGINT
           END AS ts_ms,
           lab AS lab_id, n_index, sph + 0 AS sph, cyl + 0 AS cyl,
           CASE WHEN json_type(job, '$.prescription.axis') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(job ->> '$.prescription.axis' AS INTEGER) END AS axis,
           CASE WHEN json_type(job, '$.prescription.add') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (job ->> '$.prescription.add')::DOUBLE + 0 END AS addition
    FROM (SELECT *, job ->> '$.timestamp' AS written FROM live_jobs)
)
SELECT *
FROM (SELECT partition_id, msg_offset, status FROM job_texts WHERE origin = 'message')
LEFT JOIN typed USING (partition_id, msg_offset)
