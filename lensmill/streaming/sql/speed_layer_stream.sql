SELECT *, (sum(count) OVER (PARTITION BY n_index, lab))::BIGINT AS index_count
FROM (SELECT meridian, n_index, lab, count(*) AS count FROM live_jobs GROUP BY ALL)
