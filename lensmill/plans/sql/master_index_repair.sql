WITH repaired AS (
    SELECT lab, n_index AS stored, band
    FROM master_rows
    JOIN index_bands ON meridian > above AND meridian <= up_to
    WHERE lab IS NOT NULL AND has_power
)
SELECT n_index, lab, coalesce(was.jobs, 0) AS old_count, coalesce(now.jobs, 0) AS new_count,
       coalesce(now.had_none, 0) AS filled
FROM (SELECT stored AS n_index, lab, count(*) AS jobs FROM repaired WHERE stored IS NOT NULL GROUP BY ALL) AS was
FULL JOIN (
    SELECT band AS n_index, lab, count(*) AS jobs, count(*) FILTER (stored IS NULL) AS had_none
    FROM repaired
    GROUP BY ALL
) AS now USING (n_index, lab)
