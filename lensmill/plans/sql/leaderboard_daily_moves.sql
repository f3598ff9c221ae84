WITH daily AS (
    SELECT make_timestamp(ts_ms * 1000)::DATE AS job_day, n_index, lab, count(*) AS count
    FROM history_jobs
    WHERE ts_ms BETWEEN 0 AND 9000000000000
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_day, n_index ORDER BY count DESC, lab DESC) AS place FROM daily
)
SELECT today.job_day, today.n_index, today.place, today.lab, today.count,
       yesterday.place AS previous_place, yesterday.place - today.place AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.job_day = today.job_day - 1 AND yesterday.n_index = today.n_index AND yesterday.lab = today.lab
WHERE today.place <= 11
