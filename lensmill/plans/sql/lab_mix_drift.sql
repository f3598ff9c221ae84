WITH counts AS (
    SELECT lab, n_index, count(*) FILTER (NOT is_live) AS history, count(*) FILTER (is_live) AS live
    FROM (SELECT lab, n_index, false AS is_live FROM history_jobs
          UNION ALL
          SELECT lab, n_index, true FROM live_jobs)
    GROUP BY ALL
),
mixes AS (
    SELECT *, (history + live) / sum(history + live) OVER of_lab AS pooled,
           live / sum(live) OVER of_lab - history / sum(history) OVER of_lab AS gain
    FROM counts
    WINDOW of_lab AS (PARTITION BY lab)
)
SELECT lab, sum(history)::BIGINT AS history_jobs, sum(live)::BIGINT AS live_jobs,
       sum(abs(gain)) / 2 AS drift,
       sum(sqrt(pooled * (1 - pooled))) * sqrt((1 / sum(history) + 1 / sum(live)) / (2 * pi())) AS noise,
       first(n_index ORDER BY gain DESC, n_index DESC) FILTER (gain > 0) AS rising_index
FROM mixes
GROUP BY lab
HAVING sum(history) > 0 AND sum(live) > 0
