-- The design jobs with their time in epoch milliseconds, null if it is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(ts_text, '\d+') AND try_cast(ts_text AS BIGINT) <= 9000000000000
                THEN try_cast(ts_text AS BIGINT)
            WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN floor(epoch_us(try_cast(ts_text AS TIMESTAMPTZ)) / 1000)::BIGINT
       END AS ts_ms
FROM design_jobs
