SELECT n_index, lab, count(*) AS count FROM history_jobs GROUP BY ALL
