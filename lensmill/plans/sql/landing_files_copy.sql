SELECT payload AS line_text, count(*) AS copies FROM job_texts WHERE origin = 'landing' GROUP BY ALL
