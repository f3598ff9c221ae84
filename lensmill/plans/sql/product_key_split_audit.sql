WITH products AS (
    SELECT entry.design_name, entry.design_type, count(*) AS count,
           entry.design_name || '_' || entry.design_type AS product_key
    FROM (SELECT unnest(design) AS entry FROM design_jobs)
    WHERE entry.design_name IS NOT NULL AND entry.design_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, split_part(product_key, '_', 1) AS split_name, split_part(product_key, '_', 2) AS split_type,
       split_name <> design_name OR split_type <> design_type AS is_damaged,
       (sum(count) OVER (PARTITION BY product_key))::BIGINT AS key_count
FROM products
