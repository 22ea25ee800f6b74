-- Outcome counts and failure rate per job over the whole history.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT lower(trim(job_id)) AS job_id_guid, count(*) AS runs,
       count(*) FILTER (WHERE run_status = 0) AS failed, count(*) FILTER (WHERE run_status = 1) AS succeeded,
       count(*) FILTER (WHERE run_status = 3) AS cancelled,
       CAST(count(*) FILTER (WHERE run_status = 0) AS DOUBLE) / count(*) AS failure_rate
FROM h WHERE step_id = 0 GROUP BY 1
