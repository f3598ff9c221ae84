-- The valid enriched messages, with the two-minute interval in which each arrived.
SELECT *, make_timestamp(floor(epoch_us(arrived_at) / 120e6)::BIGINT * 120000000) AS interval_start
FROM job_texts
WHERE origin = 'message' AND status = 'ok'
