SELECT 'power' AS view_level, meridian, n_index, lab, count(*) AS count FROM history_jobs GROUP BY ALL
UNION ALL
SELECT 'index_lab', NULL, n_index, lab, count(*) FROM history_jobs GROUP BY n_index, lab
UNION ALL
SELECT 'index', NULL, n_index, NULL, count(*) FROM history_jobs GROUP BY n_index
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*) FROM history_jobs
