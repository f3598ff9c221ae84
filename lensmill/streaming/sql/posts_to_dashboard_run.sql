WITH kept AS (
    SELECT lab_id AS lab, ts_ns // 600000000000 - (ts_ns % 600000000000 < 0)::BIGINT AS bucket,
           first(amount ORDER BY is_posted DESC, received_at DESC, post_id DESC, line_no DESC, amount DESC) AS latest,
           first(amount ORDER BY received_at DESC, amount DESC) FILTER (NOT is_posted) AS earlier
    FROM point_writes
    WHERE series = 'total_production'
    GROUP BY lab_id, n_index, ts_ns
)
SELECT make_timestamp(bucket * 600000000) AS bucket_start, lab, count(*) AS points, sum(latest)::BIGINT AS production,
       (sum(latest) - coalesce(sum(earlier), 0))::BIGINT AS change
FROM kept
GROUP BY bucket, lab
