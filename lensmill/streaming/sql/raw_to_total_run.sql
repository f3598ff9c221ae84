SELECT meridian, n_index, lab_id AS lab, count(*) AS count FROM enriched_jobs GROUP BY ALL
