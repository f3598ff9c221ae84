WITH ids AS (
    SELECT lab_id, coalesce(seen.jobs, 0) AS jobs, labs.lab_id IS NOT NULL AS is_registered,
           translate(trim(lab_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT lab_id, count(*) AS jobs FROM master_jobs WHERE lab_id IS NOT NULL GROUP BY ALL) AS seen
    FULL JOIN labs USING (lab_id)
)
SELECT lab_id, jobs,
       CASE WHEN is_registered AND jobs > 0 THEN 'active'
            WHEN is_registered THEN 'silent'
            WHEN least_id IS NOT NULL THEN 'variant'
            ELSE 'unknown' END AS status,
       CASE WHEN is_registered THEN lab_id ELSE least_id END AS registered_id
FROM ids
LEFT JOIN (SELECT folded, min(lab_id) AS least_id FROM ids WHERE is_registered GROUP BY ALL) USING (folded)
