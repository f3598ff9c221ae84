SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY count DESC, meridian, n_index, lab) AS place
FROM (SELECT interval_start, meridian, n_index, lab, count(*) AS count FROM live_jobs GROUP BY ALL)
