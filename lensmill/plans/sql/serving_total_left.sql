SELECT meridian, n_index, lab,
       batch.jobs AS count_x, coalesce(realtime.jobs, 0) AS count_y, count_x + count_y AS count
FROM (SELECT meridian, n_index, lab, count(*) AS jobs FROM history_jobs GROUP BY ALL) AS batch
LEFT JOIN (SELECT meridian, n_index, lab, count(*) AS jobs FROM live_jobs GROUP BY ALL) AS realtime
    USING (meridian, n_index, lab)
WHERE EXISTS (SELECT 1 FROM live_jobs)
