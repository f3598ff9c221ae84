WITH per_lab AS (
    SELECT lab AS lab_id, sum(amount) AS made, sum(sum(amount)) OVER () AS total
    FROM produced
    WHERE age_ns BETWEEN 0 AND 7200000000000
    GROUP BY lab
),
slices AS (
    SELECT CASE WHEN made * 20 < total THEN 'Others' ELSE lab_id END AS lab, made * 20 < total AS is_others,
           sum(made)::BIGINT AS production, sum(made) / max(total) AS share
    FROM per_lab
    WHERE total > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY production DESC, is_others, lab) AS place FROM slices
