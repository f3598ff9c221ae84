WITH recent AS (
    SELECT * FROM produced WHERE age_ns BETWEEN 0 AND 7200000000000
),
buckets AS (
    SELECT lab, (floor(now_us / 600e6)::BIGINT - unnest(range(13))) * 600000000 AS ten_minutes_us
    FROM (SELECT DISTINCT lab, now_us FROM recent)
)
SELECT make_timestamp(ten_minutes_us) AS bucket_start, lab, sum(amount)::BIGINT AS production
FROM buckets
LEFT JOIN recent USING (lab, ten_minutes_us)
GROUP BY ALL
