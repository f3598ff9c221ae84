SELECT left(run_dir, 8) AS run_day, count(DISTINCT run_dir) AS runs, count(*) AS jobs,
       count(DISTINCT lab_id) AS labs, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM master_jobs
GROUP BY ALL
