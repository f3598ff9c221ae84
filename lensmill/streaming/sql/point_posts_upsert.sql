SELECT series, lab_id, n_index, ts_ns,
       first(amount ORDER BY is_posted DESC, received_at DESC, post_id DESC, line_no DESC, amount DESC) AS amount,
       CASE WHEN bool_and(is_posted) THEN 'insert' WHEN bool_or(is_posted) THEN 'update' ELSE 'keep' END AS outcome
FROM point_writes
GROUP BY series, lab_id, n_index, ts_ns
