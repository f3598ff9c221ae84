SELECT partition_id, msg_offset, meridian, n_index, lab, coalesce(jobs, 0) AS batch_count, jobs IS NULL AS is_new
FROM live_jobs
LEFT JOIN (SELECT meridian, n_index, lab, count(*) AS jobs FROM history_jobs GROUP BY ALL)
    USING (meridian, n_index, lab)
