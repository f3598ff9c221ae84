WITH made AS (
    SELECT hour_us, lab_id AS lab, count(*) AS total
    FROM master_jobs
    JOIN monitored_hours ON floor(ts_ms / 3600e3) = hour_us // 3600000000
    WHERE lab_id IS NOT NULL
    GROUP BY ALL
),
monitored AS (
    SELECT hour_us, lab, sum(amount)::BIGINT AS total FROM produced JOIN monitored_hours USING (hour_us) GROUP BY ALL
)
SELECT make_timestamp(hour_us) AS hour_start, lab,
       coalesce(made.total, 0) AS jobs, coalesce(monitored.total, 0) AS production,
       production - jobs AS difference,
       CASE WHEN difference = 0 THEN 'match' WHEN difference < 0 THEN 'under' ELSE 'over' END AS status
FROM made
FULL JOIN monitored USING (hour_us, lab)
