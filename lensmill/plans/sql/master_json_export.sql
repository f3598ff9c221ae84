SELECT run_dir, ts_ms, lab AS lab_id, n_index, sph, cyl, axis,
       CASE WHEN isfinite(addition) THEN addition END AS addition
FROM history_jobs
