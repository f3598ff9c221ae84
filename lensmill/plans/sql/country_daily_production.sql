WITH zones AS (
    -- DuckDB also lists old three-letter names, such as PST, that the IANA database doesn't have.
    SELECT name FROM pg_timezone_names()
    WHERE length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
)
SELECT coalesce(labs.country, 'unknown') AS country,
       timezone(coalesce(zones.name, 'UTC'), make_timestamptz(ts_ms * 1000))::DATE AS local_day,
       n_index, count(*) AS count, count(DISTINCT lab) AS labs
FROM history_jobs
LEFT JOIN labs ON labs.lab_id = lab
LEFT JOIN zones ON zones.name = labs.time_zone
WHERE ts_ms BETWEEN 0 AND 9000000000000
GROUP BY ALL
