-- Failed steps per error number and severity.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT sql_message_id, sql_severity, count(*) AS failures, count(DISTINCT lower(trim(job_id))) AS jobs,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM h WHERE step_id > 0 AND run_status = 0 GROUP BY 1, 2
