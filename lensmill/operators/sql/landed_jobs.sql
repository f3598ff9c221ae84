-- The valid jobs in the data files of the landing zone.
SELECT * FROM job_texts WHERE origin = 'landing' AND status = 'ok'
