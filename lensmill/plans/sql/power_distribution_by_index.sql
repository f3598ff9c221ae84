SELECT n_index, meridian, count,
       count / sum(count) OVER (PARTITION BY n_index) AS share,
       sum(count) OVER (PARTITION BY n_index ORDER BY meridian)
           / sum(count) OVER (PARTITION BY n_index) AS cumulative_share,
       count / sum(count) OVER (PARTITION BY meridian) AS share_of_meridian
FROM (
    SELECT n_index, meridian, count(*) AS count
    FROM (SELECT n_index, meridian FROM history_jobs UNION ALL SELECT n_index, meridian FROM live_jobs)
    GROUP BY ALL
)
