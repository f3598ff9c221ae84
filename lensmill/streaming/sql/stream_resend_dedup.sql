SELECT n_index, lab, count(DISTINCT payload) AS count, count(*) - count(DISTINCT payload) AS resends
FROM live_jobs
GROUP BY n_index, lab
