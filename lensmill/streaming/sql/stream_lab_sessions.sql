WITH moments AS (
    SELECT lab, ts_us // 1000 - (ts_us % 1000 < 0)::BIGINT AS ts_ms, sum(amount) AS amount FROM produced GROUP BY ALL
),
marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY lab ORDER BY ts_ms) > 1800000 AS is_restart FROM moments
),
sessions AS (
    SELECT lab, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, sum(amount)::BIGINT AS production
    FROM (SELECT *, count(*) FILTER (is_restart) OVER (PARTITION BY lab ORDER BY ts_ms) AS session_no FROM marked)
    GROUP BY lab, session_no
)
SELECT *, start_ms - lag(end_ms) OVER (PARTITION BY lab ORDER BY start_ms) AS idle_before_ms FROM sessions
