SELECT ts_ms, product_id, lab[1].lab_name AS lab_id, lab[1].country AS country, design_no,
       design[design_no].design_name AS design_name, design[design_no].design_type AS design_type,
       design_name || '_' || design_type AS product_key
FROM (
    SELECT *, unnest(CASE WHEN len(design) > 0 THEN range(1, len(design) + 1) ELSE [NULL] END)::INTEGER AS design_no
    FROM timed_design_jobs
)
