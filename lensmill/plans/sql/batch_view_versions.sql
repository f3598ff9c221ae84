WITH changes AS (
    SELECT run_dir, count(*) AS jobs, min(run_dir) OVER (PARTITION BY meridian, n_index, lab) AS first_run
    FROM history_jobs
    GROUP BY run_dir, meridian, n_index, lab
),
runs AS (
    SELECT run_dir,
           coalesce(sum(jobs), 0)::BIGINT AS added_jobs,
           count(*) FILTER (first_run = run_dir) AS inserted_keys,
           count(*) FILTER (first_run < run_dir) AS updated_keys
    FROM (SELECT DISTINCT run_dir FROM master_jobs)
    LEFT JOIN changes USING (run_dir)
    GROUP BY run_dir
)
SELECT *,
       (sum(inserted_keys) OVER (ORDER BY run_dir))::BIGINT AS view_keys,
       (sum(added_jobs) OVER (ORDER BY run_dir))::BIGINT AS view_jobs
FROM runs
