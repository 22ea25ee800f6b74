-- The landed table holds every distinct history row once.
SELECT DISTINCT * FROM job_history
