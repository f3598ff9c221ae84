WITH clock AS (
    SELECT floor(epoch_us(max(arrived_at)) / 3600e6)::BIGINT * 3600000000 AS hour_us FROM job_messages HAVING count(*) > 0
),
periods AS (
    SELECT epoch_us(interval_start) + 120000000 AS end_us, count(*) AS jobs FROM live_jobs GROUP BY ALL
)
SELECT 'landing' AS kind, make_timestamp(end_us) AS up_to, jobs, end_us <= hour_us AS is_cleared FROM periods, clock
UNION ALL
SELECT 'realtime', make_timestamp(end_us), jobs, end_us <= hour_us - 3600000000 FROM periods, clock
UNION ALL
SELECT 'batch_view', make_timestamp(cut_us), (SELECT coalesce(sum(jobs), 0)::BIGINT FROM periods WHERE end_us <= cut_us),
       hours_before = 2
FROM (SELECT hours_before, hour_us - hours_before * 3600000000 AS cut_us FROM clock, unnest([2, 1]) AS cuts(hours_before))
