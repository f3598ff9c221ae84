WITH newest AS (
    SELECT n_index, lab, interval_start AS scored_at, count(*) AS score
    FROM live_jobs
    GROUP BY n_index, lab, interval_start
    QUALIFY row_number() OVER (PARTITION BY n_index, lab ORDER BY interval_start DESC) = 1
)
SELECT n_index, row_number() OVER (PARTITION BY n_index ORDER BY score DESC, lab DESC) AS place, lab, score, scored_at
FROM newest
QUALIFY place <= 11
