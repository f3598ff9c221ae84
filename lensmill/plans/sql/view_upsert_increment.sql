WITH stored AS (
    SELECT meridian, n_index, lab, count(*) AS jobs FROM history_jobs GROUP BY ALL
),
landed AS (
    SELECT meridian, n_index, lab, count(*) AS jobs, count(DISTINCT dir_name) AS folders
    FROM landed_jobs
    GROUP BY ALL
)
SELECT meridian, n_index, lab,
       coalesce(stored.jobs, 0) AS old_count,
       coalesce(landed.jobs, 0) AS added,
       old_count + added AS count,
       coalesce(folders, 0) AS increments,
       CASE WHEN old_count = 0 THEN 'insert' WHEN added = 0 THEN 'keep' ELSE 'update' END AS outcome
FROM stored
FULL JOIN landed USING (meridian, n_index, lab)
