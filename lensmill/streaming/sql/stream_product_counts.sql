SELECT make_timestamp(floor(ts_ms / 120e3)::BIGINT * 120000000) AS window_start,
       entry.design_name, entry.design_type, entry.design_name || '_' || entry.design_type AS product_key,
       count(*) AS count
FROM (SELECT ts_ms, unnest(design) AS entry FROM timed_design_jobs)
WHERE ts_ms IS NOT NULL AND entry.design_name IS NOT NULL AND entry.design_type IS NOT NULL
GROUP BY ALL
