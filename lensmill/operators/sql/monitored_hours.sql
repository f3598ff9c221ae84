-- The starts, in microseconds, of the hours that lie wholly between the store's first and latest write.
SELECT unnest(range(ceil(first_us / 3600e6)::BIGINT, floor(last_us / 3600e6)::BIGINT)) * 3600000000 AS hour_us
FROM (SELECT epoch_us(min(received_at)) AS first_us, epoch_us(max(received_at)) AS last_us FROM production_points)
