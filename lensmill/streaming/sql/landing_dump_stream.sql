SELECT strftime(interval_start + INTERVAL 2 MINUTE, '%Y%m%d_%H%M%S') AS dir_name,
       count(*) AS jobs, count(DISTINCT lab) AS labs
FROM live_jobs
GROUP BY ALL
