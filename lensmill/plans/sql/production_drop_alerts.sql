WITH calendar AS (
    SELECT lab, unnest((SELECT list(hour_us) FROM monitored_hours)) AS hour_us
    FROM (SELECT DISTINCT lab FROM produced)
),
hourly AS (
    SELECT lab, hour_us, coalesce(sum(amount), 0)::BIGINT AS production
    FROM calendar
    LEFT JOIN produced USING (lab, hour_us)
    GROUP BY ALL
),
compared AS (
    SELECT *, [lag(production, 24) OVER w, lag(production, 48) OVER w, lag(production, 72) OVER w] AS earlier
    FROM hourly
    WINDOW w AS (PARTITION BY lab ORDER BY hour_us)
)
SELECT lab, make_timestamp(hour_us) AS hour_start, production, list_sort(earlier)[2] AS usual
FROM compared
WHERE earlier[3] IS NOT NULL AND usual >= 3 AND production * 4 < usual
