SELECT row_number() OVER (ORDER BY count DESC, meridian, n_index, lab) AS place, *
FROM (SELECT meridian, n_index, lab, count(*) AS count FROM history_jobs GROUP BY ALL)
QUALIFY place <= 5
