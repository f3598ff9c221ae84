WITH finishes AS (
    SELECT hour, row_number() OVER (ORDER BY hour) AS finish_no, 1 + finish_no % 2 AS emptied_view
    FROM (
        SELECT unnest(range(min(hour) + 1, max(hour) + 1)) AS hour
        FROM (SELECT floor(epoch_us(arrived_at) / 3600e6)::BIGINT AS hour FROM job_messages)
    )
),
emptied AS (
    SELECT emptied_view AS view_no, max(hour) * 3600000000 AS emptied_us FROM finishes GROUP BY ALL
)
SELECT view_no::INTEGER AS view_no, n_index, lab, count(*) AS count,
       view_no <> coalesce((SELECT arg_max(emptied_view, hour) FROM finishes), 2) AS is_active
FROM (SELECT *, unnest([1, 2]) AS view_no FROM live_jobs)
LEFT JOIN emptied USING (view_no)
WHERE emptied_us IS NULL OR epoch_us(arrived_at) >= emptied_us
GROUP BY view_no, n_index, lab
