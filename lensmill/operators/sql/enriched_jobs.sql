-- The raw messages with readable data, with the prescription that it holds and the index of its band.
WITH bytes AS (
    SELECT *, [try_cast('0x' || data[2 * i + 1 : 2 * i + 2] AS INTEGER) FOR i IN range(1, 10)] AS b
    FROM raw_jobs
    WHERE regexp_full_match(data, '0x[0-9A-Fa-f]{18,}')
),
dioptres AS (
    SELECT *,
           [len([c FOR c IN [6, 23, 39, 54, 68, 78, 86, 91, 96, 98] IF c <= x % 101]) FOR x IN b] AS whole,
           [CASE WHEN x % 2 = 0 THEN -1 ELSE 1 END FOR x IN b] AS sign,
           [(x % 4) / 4 FOR x IN b] AS fraction
    FROM bytes
),
prescribed AS (
    SELECT partition_id, msg_offset, ts_ms, lab_id,
           whole[1] * sign[2] + fraction[3] AS sph,
           0 - abs(whole[4] * sign[5] + fraction[6]) AS cyl,
           5 * (b[9] % 18) AS axis,
           len([c FOR c IN [20, 47, 77] IF c <= b[7] % 101]) + fraction[8] AS addition,
           greatest(abs(sph), abs(sph + cyl)) AS meridian
    FROM dioptres
)
SELECT prescribed.*, band AS n_index
FROM prescribed
JOIN index_bands ON meridian > above AND meridian <= up_to
