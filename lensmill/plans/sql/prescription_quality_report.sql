SELECT lab, count(*) AS jobs,
       count(*) FILTER (n_index IS NULL) AS no_index,
       count(*) FILTER (NOT has_power) AS no_power,
       count(*) FILTER (len([p FOR p IN [sph, cyl, addition] IF isfinite(p) AND p * 4 <> floor(p * 4)]) > 0)
           AS off_grid,
       count(*) FILTER (isfinite(cyl) AND cyl > 0) AS plus_cyl,
       count(*) FILTER (
           (isfinite(sph) AND abs(sph) > 10.75)
           OR (isfinite(cyl) AND abs(cyl) > 10.75)
           OR (isfinite(addition) AND addition NOT BETWEEN 0 AND 3.75)
           OR axis NOT BETWEEN 0 AND 180
       ) AS out_of_range,
       count(*) FILTER (ts_ms IS NULL OR ts_ms NOT BETWEEN 1000000000000 AND 9000000000000) AS bad_time
FROM master_rows
GROUP BY lab
