SELECT dir_name, file_name,
       count(*) FILTER (status = 'ok') AS appended, count(*) FILTER (status <> 'ok') AS quarantined
FROM job_texts
WHERE origin = 'landing'
GROUP BY dir_name, file_name
