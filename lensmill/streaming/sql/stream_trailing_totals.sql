WITH totals AS (
    SELECT make_timestamp(ten_minutes_us + step * 600000000) AS window_end, lab, sum(amount)::BIGINT AS production
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM produced)
    GROUP BY ALL
)
SELECT *, production / nullif(sum(production) OVER (PARTITION BY window_end), 0) AS share FROM totals
