WITH older AS (
    SELECT greatest(abs(prescription.sph), abs(prescription.sph + prescription.cyl)) AS meridian,
           lab[1].lab_name AS lab_name
    FROM design_jobs
    WHERE isfinite(prescription.sph) AND isfinite(prescription.cyl) AND lab[1].lab_name IS NOT NULL
)
SELECT meridian, n_index, lab, count(*) AS count, count(*) FILTER (is_older) AS backfilled
FROM (
    SELECT meridian, n_index, lab, false AS is_older FROM history_jobs
    UNION ALL
    SELECT meridian, band, lab_name, true FROM older JOIN index_bands ON meridian > above AND meridian <= up_to
)
GROUP BY meridian, n_index, lab
