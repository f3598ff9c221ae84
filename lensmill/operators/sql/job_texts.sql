-- Enriched messages and the lines of landed data files, decoded, with the status of each.
WITH texts AS (
    SELECT 'message' AS origin, partition_id, msg_offset, arrived_at, payload FROM job_messages
    UNION ALL BY NAME
    SELECT 'landing' AS origin, dir_name, file_name,
           unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS payload
    FROM landing_lines
    WHERE starts_with(file_name, 'p')
),
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS job FROM texts
),
fields AS (
    SELECT *,
           CASE WHEN json_type(job, '$.lab_id') = 'VARCHAR' THEN job ->> '$.lab_id' END AS lab,
           CASE WHEN json_type(job, '$.index') = 'VARCHAR' THEN job ->> '$.index' END AS n_index,
           CASE WHEN json_type(job, '$.prescription.sph') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (job ->> '$.prescription.sph')::DOUBLE END AS sph,
           CASE WHEN json_type(job, '$.prescription.cyl') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (job ->> '$.prescription.cyl')::DOUBLE END AS cyl
    FROM parsed
)
SELECT *,
       greatest(abs(sph), abs(sph + cyl)) AS meridian,
       CASE WHEN json_type(job) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN lab IS NULL THEN 'bad_lab'
            WHEN n_index IS NULL THEN 'bad_index'
            WHEN NOT coalesce(isfinite(sph) AND isfinite(cyl), false) THEN 'bad_prescription'
            ELSE 'ok' END AS status
FROM fields
