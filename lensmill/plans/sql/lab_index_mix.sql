SELECT lab, count(*) AS jobs,
       count(*) FILTER (n_index = '1.5') AS n_150,
       count(*) FILTER (n_index = '1.53') AS n_153,
       count(*) FILTER (n_index = '1.6') AS n_160,
       count(*) FILTER (n_index = '1.67') AS n_167,
       count(*) FILTER (n_index = '1.74') AS n_174,
       count(*) FILTER (n_index NOT IN ('1.5', '1.53', '1.6', '1.67', '1.74')) AS n_other,
       min(meridian) FILTER (position * 100 >= of_lab * 50) AS median_meridian,
       min(meridian) FILTER (position * 100 >= of_lab * 95) AS p95_meridian
FROM (
    SELECT *, row_number() OVER (PARTITION BY lab ORDER BY meridian) AS position,
           count(*) OVER (PARTITION BY lab) AS of_lab
    FROM history_jobs
)
GROUP BY lab
