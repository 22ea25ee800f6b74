-- One row per instance id (copies are identical).
SELECT DISTINCT * FROM job_history
