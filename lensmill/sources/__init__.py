"""Sources of job data: recorded tables, topics, the landing zone and the master data."""
