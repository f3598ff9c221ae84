SELECT make_timestamp(ts_ms // 300000 * 300000000) AS bucket_start, lab_id AS lab, count(*) AS production,
       arg_max('total_production,lab_id="' || lab_id || '" value=1 ' || (ts_ms * 1000000), ts_ms) AS last_line
FROM raw_jobs
GROUP BY bucket_start, lab_id
