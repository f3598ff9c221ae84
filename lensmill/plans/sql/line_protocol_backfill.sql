SELECT ts_ms * 1000000 AS ts_ns,
       'total_production,lab_id="' || lab_id || '",index="' || n_index || '" value=1 ' || ts_ns AS point_line
FROM master_jobs
WHERE ts_ms BETWEEN 0 AND 9000000000000 AND NOT regexp_matches(lab_id || n_index, '[\r\n]')
