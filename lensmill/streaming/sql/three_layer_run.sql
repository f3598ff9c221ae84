SELECT meridian, n_index, lab,
       count(*) FILTER (is_covered) AS count_x, count(*) FILTER (NOT is_covered) AS count_y, count(*) AS count
FROM (
    SELECT meridian, n_index, lab, true AS is_covered FROM history_jobs
    UNION ALL
    SELECT meridian, n_index, lab, true FROM landed_jobs
    UNION ALL
    SELECT meridian, n_index, lab,
           epoch_us(arrived_at) < (SELECT floor(epoch_us(max(arrived_at)) / 3600e6) * 3600e6 FROM job_messages)
    FROM live_jobs
)
GROUP BY meridian, n_index, lab
