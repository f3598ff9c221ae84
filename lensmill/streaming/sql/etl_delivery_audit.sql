SELECT lab_id, ts_ms,
       count(*) FILTER (is_raw) AS raw_records, count(*) FILTER (NOT is_raw) AS enriched_records,
       CASE WHEN enriched_records = 0 THEN 'lost'
            WHEN raw_records = 0 THEN 'orphan'
            WHEN raw_records = enriched_records THEN 'delivered'
            ELSE 'uneven' END AS status,
       min(epoch_us(arrived_at)) FILTER (NOT is_raw) - min(epoch_us(arrived_at)) FILTER (is_raw) AS delay_us
FROM envelopes
GROUP BY lab_id, ts_ms
