SELECT series, lab_id, n_index, ts_ns, amount, make_timestamp(epoch_us(received_at)) AS received_at,
       count(*) OVER point AS writes, (sum(amount) OVER point - amount)::BIGINT AS overwritten
FROM production_points
WHERE series IS NOT NULL AND lab_id IS NOT NULL AND ts_ns IS NOT NULL AND amount IS NOT NULL
WINDOW point AS (PARTITION BY series, lab_id, n_index, ts_ns)
QUALIFY row_number() OVER (point ORDER BY production_points.received_at DESC, amount DESC) = 1
