WITH documents AS (
    SELECT DISTINCT archive_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM legacy_documents
),
elements AS (
    SELECT archive_id, unnest(jobs) AS job, generate_subscripts(jobs, 1)::INTEGER AS job_no
    FROM (SELECT archive_id, json_extract(document, '$[*]') AS jobs FROM documents WHERE json_type(document) = 'ARRAY')
),
jobs AS (
    SELECT *, job ->> '$.timestamp' AS written,
           [CASE WHEN json_type(job, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (job ->> path)::DOUBLE + 0 END
            FOR path IN ['$.prescription.sph', '$.prescription.cyl', '$.prescription.Add', '$.index']] AS numbers,
           [CASE WHEN json_type(job, path) IN ('BIGINT', 'UBIGINT') THEN try_cast(job ->> path AS BIGINT) END
            FOR path IN ['$.timestamp', '$.prescription.axis', '$.product_id']] AS integers,
           [CASE WHEN json_type(job, path) = 'VARCHAR' THEN job ->> path END
            FOR path IN ['$.labid', '$.lab[0].name']] AS strings
    FROM elements
    WHERE json_type(job) = 'OBJECT'
)
SELECT archive_id, job_no,
       CASE WHEN regexp_full_match(written, '\d+') THEN try_cast(written AS BIGINT)
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN floor(epoch_us(try_cast(written AS TIMESTAMPTZ)) / 1000)::BIGINT
            ELSE integers[1] END AS ts_ms,
       coalesce(strings[1], strings[2]) AS lab_id,
       numbers[1] AS sph, numbers[2] AS cyl, try_cast(integers[2] AS INTEGER) AS axis, numbers[3] AS addition,
       regexp_replace(numbers[4]::VARCHAR, '\.0$', '') AS n_index,
       integers[3] AS product_id,
       coalesce(json_array_length(job, '$.design'), 0)::INTEGER AS designs
FROM jobs
