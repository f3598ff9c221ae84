-- The complete writes to the time series: the good posted lines and the stored ones.
WITH lines AS (
    SELECT post_id, received_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM point_posts)
),
matched AS (
    SELECT *, regexp_extract(
        line,
        '^([^, ]+),lab_id="([^"]*)"(,index="([^"]*)")? value=(-?[0-9]+) (-?[0-9]+)$',
        ['series', 'lab_id', 'tag', 'n_index', 'amount', 'ts_ns']
    ) AS m
    FROM lines
),
writes AS (
    SELECT true AS is_posted, m.series, m.lab_id, CASE WHEN m.tag <> '' THEN m.n_index END AS n_index,
           try_cast(m.ts_ns AS BIGINT) AS ts_ns, try_cast(m.amount AS BIGINT) AS amount,
           received_at, post_id, line_no
    FROM matched
    UNION ALL BY NAME
    SELECT false AS is_posted, * FROM production_points
)
SELECT * FROM writes
WHERE series IS NOT NULL AND lab_id IS NOT NULL AND ts_ns IS NOT NULL AND amount IS NOT NULL
