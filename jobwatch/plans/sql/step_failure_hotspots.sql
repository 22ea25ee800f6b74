-- Executions, failures and retries per job step.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT lower(trim(job_id)) AS job_id_guid, step_id, count(*) AS executions,
       count(*) FILTER (WHERE run_status = 0) AS failures, count(*) FILTER (WHERE run_status = 2) AS retries,
       CAST(count(*) FILTER (WHERE run_status = 0) AS DOUBLE) / count(*) AS failure_rate
FROM h WHERE step_id > 0 GROUP BY 1, 2
