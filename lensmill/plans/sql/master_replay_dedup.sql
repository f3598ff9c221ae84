WITH copies AS (
    SELECT run_dir, ts_ms IS NULL OR row_number() OVER job = 1 AS is_kept, first(run_dir) OVER job AS first_run
    FROM master_rows
    WINDOW job AS (PARTITION BY lab, ts_ms, n_index, sph + 0, cyl + 0, axis, addition + 0 ORDER BY run_dir)
)
SELECT run_dir, count(*) AS jobs,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (NOT is_kept AND first_run < run_dir) AS replayed,
       count(*) FILTER (NOT is_kept AND first_run = run_dir) AS resent
FROM copies
GROUP BY run_dir
