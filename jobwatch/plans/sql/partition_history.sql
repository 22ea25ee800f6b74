-- Distinct instances per run date.
SELECT run_date, count(DISTINCT instance_id) AS rows FROM job_history GROUP BY run_date
