SELECT meridian, n_index, lab, count(*) AS count
FROM (
    SELECT meridian, n_index, lab FROM history_jobs
    UNION ALL
    SELECT meridian, n_index, lab FROM landed_jobs
)
GROUP BY ALL
