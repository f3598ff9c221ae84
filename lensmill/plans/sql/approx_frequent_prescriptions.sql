SELECT *, (sum(estimated_jobs) OVER ())::BIGINT AS total_jobs
FROM (
    SELECT sph + 0 AS sph, cyl + 0 AS cyl, axis, addition + 0 AS addition, count(*) AS estimated_jobs
    FROM master_rows
    WHERE has_power AND isfinite(addition) AND axis IS NOT NULL
    GROUP BY ALL
)
QUALIFY estimated_jobs * 1000 >= total_jobs
