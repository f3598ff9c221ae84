SELECT partition_id, msg_offset, ts_ms, lab_id, sph, cyl, axis, addition, n_index,
       'total_production,lab_id="' || lab_id || '",index="' || n_index || '" value=1 ' || (ts_ms * 1000000)
           AS point_line
FROM enriched_jobs
