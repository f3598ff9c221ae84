WITH shown AS (
    SELECT lab_id AS lab, ts_ms, arrived_at, unnest(range(ts_ms // 60000, ts_ms // 60000 + 121)) * 60000 AS refresh_ms
    FROM raw_jobs
),
labs AS (
    SELECT refresh_ms, lab, count(*) AS production, histogram(refresh_ms // 600000 - ts_ms // 600000) AS by_age,
           sum(count(*)) OVER (PARTITION BY refresh_ms) AS total
    FROM shown
    WHERE refresh_ms >= ts_ms AND refresh_ms * 1000 > epoch_us(arrived_at)
      AND refresh_ms * 1000 <= (SELECT epoch_us(max(arrived_at)) + 60000000 FROM raw_messages)
    GROUP BY refresh_ms, lab
)
SELECT make_timestamp(refresh_ms * 1000) AS refresh_at, lab, production,
       [by_age[12 - place]::BIGINT FOR place IN range(13)] AS graph, production * 20 < total AS is_others,
       CASE WHEN is_others THEN sum(production) OVER (PARTITION BY refresh_ms, is_others) ELSE production END / total
           AS slice_share
FROM labs
