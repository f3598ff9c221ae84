SELECT n_index, row_number() OVER (PARTITION BY n_index ORDER BY count DESC, lab DESC) AS place, lab, count
FROM (SELECT n_index, lab, count(*) AS count FROM history_jobs GROUP BY ALL)
QUALIFY place <= 11
