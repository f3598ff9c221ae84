-- Every row of the master data with its prescription's values, its meridian and whether it is a valid job.
SELECT run_dir, ts_ms, lab_id AS lab, n_index, prescription.*,
       greatest(abs(prescription.sph), abs(prescription.sph + prescription.cyl)) AS meridian,
       coalesce(isfinite(prescription.sph) AND isfinite(prescription.cyl), false) AS has_power,
       has_power AND lab_id IS NOT NULL AND n_index IS NOT NULL AS is_valid
FROM master_jobs
