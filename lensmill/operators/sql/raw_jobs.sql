-- The raw messages for which a point line can be written.
SELECT * FROM envelopes
WHERE is_raw AND ts_ms BETWEEN 0 AND 9000000000000 AND NOT regexp_matches(lab_id, '[\r\n]')
