SELECT *, (sum(added) OVER so_far)::BIGINT AS count, row_number() OVER so_far = 1 AS is_insert
FROM (SELECT interval_start, n_index, lab, count(*) AS added FROM live_jobs GROUP BY ALL)
WINDOW so_far AS (PARTITION BY n_index, lab ORDER BY interval_start)
