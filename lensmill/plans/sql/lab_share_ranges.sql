WITH totals AS (
    SELECT range_minutes, lab, sum(amount)::BIGINT AS production
    FROM (SELECT *, unnest([5, 15, 60, 360, 720, 1440, 2880, 10080, 43200]) AS range_minutes FROM produced)
    WHERE age_ns BETWEEN 0 AND range_minutes * 60000000000
    GROUP BY ALL
)
SELECT *,
       production / nullif(sum(production) OVER (PARTITION BY range_minutes), 0) AS share,
       row_number() OVER (PARTITION BY range_minutes ORDER BY production DESC, lab) AS place
FROM totals
