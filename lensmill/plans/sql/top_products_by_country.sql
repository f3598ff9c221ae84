WITH counts AS (
    SELECT country, entry.design_name, entry.design_type, count(*) AS count
    FROM (SELECT lab[1].country AS country, unnest(design) AS entry FROM design_jobs)
    WHERE country IS NOT NULL AND entry.design_name IS NOT NULL AND entry.design_type IS NOT NULL
    GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count DESC, design_name, design_type) AS place,
       design_name, design_type, count, count / sum(count) OVER (PARTITION BY country) AS share
FROM counts
QUALIFY place <= 11
